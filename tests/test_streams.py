"""Streams: results do not depend on batch boundaries or restarts."""

import datetime as dt
import glob
import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from itemlake.operators import changes, scan
from itemlake.sources import store
from itemlake.streaming import feeds
from tests.helpers import spark_rows


def land(spark, src, folder, n_files, order_col):
    """Splits a table into ``n_files`` files in ``order_col`` order, as they
    would land one after another."""
    df = spark.read.parquet(src).orderBy(order_col)
    staging = folder + "_staging"
    df.repartitionByRange(n_files, order_col).write.parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def move_in(files, landing, upto):
    import os
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = f"{landing}/{i:05d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_change_feed_stream_survives_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    files = land(spark, f"{root}/item_changes.parquet", f"{scratch}/feed", 6, "arrived_at")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    move_in(files, landing, 2)
    feeds._drain(feeds.run_change_feed_to_table(spark, root, landing, out, ck, compact_every=4, batch_bytes=1))
    move_in(files, landing, len(files))
    feeds._drain(feeds.run_change_feed_to_table(spark, root, landing, out, ck, compact_every=4, batch_bytes=1))
    # A third start finds nothing new and changes nothing.
    feeds._drain(feeds.run_change_feed_to_table(spark, root, landing, out, ck, compact_every=4, batch_bytes=1))
    # Six batches with a compaction after the fourth: reads use it plus two deltas.
    assert feeds._compactions(spark, out) == [3]
    assert spark_rows(feeds.current_table(spark, root, out)) == \
        spark_rows(changes.merge_change_feed(spark, root))


def test_item_lines_stream_once_each(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    files = land(spark, f"{root}/item_lines.parquet", f"{scratch}/lines", 4, "line_id")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    tags = store.tag_table(spark, root)
    move_in(files, landing, 1)
    feeds._drain(feeds.run_item_lines_to_table(spark, landing, tags, out, ck))
    move_in(files, landing, len(files))
    feeds._drain(feeds.run_item_lines_to_table(spark, landing, tags, out, ck))
    items = spark.read.parquet(out + "/items").drop("batch_id")
    quarantine = spark.read.parquet(out + "/quarantine")
    batch = scan.scan_items(spark, root)
    assert spark_rows(items) == spark_rows(batch.where("valid").select(
        "line_id", "export_id", "table_id", "n_attributes"))
    assert quarantine.count() == quarantine.select("line_id").distinct().count() == \
        batch.where(~F.col("valid")).count()


def test_hourly_counts_match_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    seen, want = set(), Counter()
    for r in pq.read_table(f"{root}/item_changes.parquet").to_pylist():
        if r["change_id"] in seen:
            continue
        seen.add(r["change_id"])
        if (r["arrived_at"] - r["changed_at"]).total_seconds() > 3600:
            continue
        start = r["changed_at"].replace(minute=0, second=0, microsecond=0)
        want[(start.astimezone(dt.timezone.utc).replace(tzinfo=None), r["table_id"], r["op"])] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in feeds.change_counts_hourly(spark, root).collect()}
    assert got == dict(want)


def test_distinct_keys_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {}
    for r in pq.read_table(f"{root}/item_changes.parquet").to_pylist():
        day = r["changed_at"].astimezone(dt.timezone.utc).date()
        exact.setdefault((day, r["table_id"]), set()).add((r["pk"], r["sk"]))
    got = {(r[0], r[1]): r[2] for r in feeds.stream_distinct_keys_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)
