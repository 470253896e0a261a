"""Values and orders at the edge of what jobs accept, with expected results written out."""

import pytest
from pyspark.sql import functions as F

from itemlake.functions import casts, components
from itemlake.operators import ordered
from itemlake.sources import store
from itemlake.streaming import feeds


def test_text_before_a_line_break_is_no_number(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(casts.INTEGER_TEXT)).collect()] == [True, False, True]


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(60).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    pair = spark.createDataFrame([(101, 100)], "src long, dst long")
    got = components.connected_components(chain.unionByName(pair)).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(0, 61), (100, 2)}


def test_ordered_reports_accept_no_rows(spark):
    empty = spark.createDataFrame([], "k string, o long, v long")
    assert ordered.with_next(empty, ["k"], F.col("o"), ["v"]).count() == 0
    assert ordered.with_max_before(empty, ["k"], F.col("o"), "v", "m").count() == 0


def test_streams_do_not_depend_on_the_order_of_files(spark, sf, scratch):
    feed = store.item_changes(spark, sf)
    days = feed.select(F.expr("percentile(unix_micros(changed_at), array(0.25, 0.5, 0.75))")).first()[0]
    parts = sum((F.unix_micros("changed_at") > d).cast("int") for d in days)
    for part in (3, 2, 1, 0):
        feed.where(parts == part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

    def drain(source, name, size):
        stream = feeds.stream_source(spark, source, feed.schema, size)
        feeds._drain(feeds.run_daily_key_sketches(stream, f"{scratch}/{name}", f"{scratch}/{name}-log"))
        return {tuple(r) for r in feeds.daily_key_estimates(spark, f"{scratch}/{name}").collect()}

    assert drain(f"{scratch}/feed", "small", 1000) == drain(f"{sf}/item_changes.parquet", "whole", 1 << 30)
    feeds._drain(feeds.run_first_seen_attributes(spark, sf, f"{scratch}/feed", f"{scratch}/seen", f"{scratch}/seen-log"))
    got = {tuple(r) for r in feeds.first_seen_state(spark, f"{scratch}/seen").collect()}
    assert got == {tuple(r) for r in feeds.first_seen_attributes(spark, sf).collect()}
