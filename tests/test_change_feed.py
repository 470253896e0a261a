"""Change-feed reports against their reference SQL, and the merge laws."""

import pytest
from pyspark.sql import functions as F

from itemlake.operators import changes
from tests.helpers import spark_rows


def test_merge_keeps_alive_keys_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    m = changes.merge_change_feed(spark, root)
    assert m.count() == m.select("table_id", "pk", "sk").distinct().count()
    # Keys touched by a taken change come from the change, others from the snapshot.
    assert m.where((F.col("origin") == "change") & F.col("seq").isNull()).count() == 0
    assert m.where((F.col("origin") == "snapshot") & F.col("line_id").isNull()).count() == 0


def test_merge_ignores_duplicate_delivery_and_arrival_order(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    base = spark_rows(changes.merge_change_feed(spark, root))
    # The same feed delivered twice, in reverse arrival order.
    import shutil
    for t in ("source_tables", "export_runs", "item_lines", "tag_codes", "target_columns"):
        shutil.copy(f"{root}/{t}.parquet", f"{scratch}/{t}.parquet")
    feed = spark.read.parquet(f"{root}/item_changes.parquet")
    feed.unionByName(feed).orderBy(F.col("arrived_at").desc()).coalesce(1) \
        .write.parquet(f"{scratch}/item_changes_dir")
    import glob
    part = glob.glob(f"{scratch}/item_changes_dir/part-*.parquet")[0]
    shutil.copy(part, f"{scratch}/item_changes.parquet")
    assert spark_rows(changes.merge_change_feed(spark, scratch)) == base
