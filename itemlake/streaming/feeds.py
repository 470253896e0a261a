"""Structured Streaming jobs over landing dump lines and the change feed.

Every job reads its source with the file stream source, keeps its progress
and state in a checkpoint folder, and writes each micro-batch's output to its
own folder; a batch replayed after a restart keeps the output it already
committed, so outputs are exactly-once whatever the batch boundaries.

``run_*`` functions start a stream and return its StreamingQuery; the
``*_job`` functions run one over a whole source until it is drained
(``availableNow``) and return the final result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from itemlake.operators import changes, keys as keys_mod
from itemlake.plans import catalog
from itemlake.sources import store

# Size of a micro-batch when draining a landing folder.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, source: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streams Parquet files from ``source``: a landing folder, or a single
    file, which is read as its folder restricted to that file name."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if source.endswith(".parquet") and not catalog.path_exists(spark, source + "/_SUCCESS") \
            and not _is_dir(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = catalog._hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _write_once(df: DataFrame, path: str) -> None:
    """Writes one micro-batch's output. A replayed batch finds its output
    already committed (``_SUCCESS``) and keeps it, since the batch's rows are
    the same; only a batch's own unfinished output is written over."""
    if catalog.path_exists(df.sparkSession, path + "/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def _drain(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def new_run_folder(spark: SparkSession, name: str) -> str:
    return f"{catalog.checkpoint_root(spark)}/streams/{name}-{catalog.new_run_id()}"


# --- dump lines to a parsed item table -----------------------------------

def run_item_lines_to_table(spark: SparkSession, source: str, tags: dict[str, str], out: str,
                            checkpoint: str, encoding_of=None, available_now: bool = True
                            ) -> StreamingQuery:
    """Parses landing dump lines into ``out/items`` (valid lines) and
    ``out/quarantine`` (corrupt lines with their reasons). Each micro-batch
    writes its own folder, overwritten if the batch is replayed."""
    lines = stream_source(spark, source, store.item_lines(spark, os.path.dirname(source)).schema
                          if source.endswith(".parquet") else spark.read.parquet(source).schema)
    tagged = F.lit(False) if encoding_of is None else encoding_of
    parsed = store.parse_text(lines.select("line_id", "export_id", "table_id", "line"), tags,
                              tagged=tagged, nodes=False, canon=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        _write_once(b.where(F.col("scan_status") == "ok")
                    .select("line_id", "export_id", "table_id", "n_attributes"),
                    _batch_folder(out + "/items", batch_id))
        _write_once(b.where(F.col("scan_status") != "ok")
                    .select("line_id", "table_id", "export_id", F.col("scan_status").alias("reason"), "line"),
                    _batch_folder(out + "/quarantine", batch_id))
        b.unpersist()

    w = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_item_lines_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Ingests every dump line as a stream; returns the parsed item table."""
    run = new_run_folder(spark, "item_lines")
    tags = store.tag_table(spark, root)
    _drain(run_item_lines_to_table(spark, f"{root.rstrip('/')}/item_lines.parquet", tags,
                                   run + "/out", run + "/checkpoint"))
    return read_batches(spark, run + "/out/items",
                        "line_id long, export_id long, table_id long, n_attributes int")


def read_batches(spark: SparkSession, path: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """The rows written under ``path`` by all micro-batches (folders
    ``batch_id=N``); ``keep_batch`` keeps the batch id column."""
    if not catalog.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df if keep_batch else df.drop("batch_id")


# --- change feed merged into the current table ----------------------------

# Micro-batches between compactions of the change-feed deltas.
COMPACT_EVERY = 10
DELTA_SCHEMA = "table_id long, pk string, sk string, seq long, op string"


def _last_per_key(df: DataFrame) -> DataFrame:
    return (df.groupBy("table_id", "pk", "sk")
            .agg(F.max_by(F.struct("seq", "op"), "seq").alias("last"))
            .select("table_id", "pk", "sk", F.col("last.seq").alias("seq"),
                    F.col("last.op").alias("op")))


def _compactions(spark: SparkSession, out: str) -> list[int]:
    p, fs = catalog._hadoop_path(spark, out + "/compacted")
    if not fs.exists(p):
        return []
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("upto=") and fs.exists(_jvm_path(spark, st.getPath().toString() + "/_SUCCESS")):
            done.append(int(name.split("=")[1]))
    return sorted(done)


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def applied_changes(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """The last applied change per key (removals kept as tombstones): the
    latest compaction (at or before ``upto``) plus the deltas after it."""
    done = [c for c in _compactions(spark, out) if upto is None or c <= upto]
    parts = []
    after = -1
    if done:
        after = done[-1]
        parts.append(spark.read.schema(DELTA_SCHEMA).parquet(f"{out}/compacted/upto={after}"))
    deltas = read_batches(spark, out + "/deltas", DELTA_SCHEMA + ", batch_id long", keep_batch=True)
    cond = F.col("batch_id") > after
    if upto is not None:
        cond = cond & (F.col("batch_id") <= upto)
    parts.append(deltas.where(cond).drop("batch_id"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return _last_per_key(union)


def run_change_feed_to_table(spark: SparkSession, root: str, source: str, out: str,
                             checkpoint: str, available_now: bool = True,
                             compact_every: int = COMPACT_EVERY, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Applies the change feed to the table snapshots incrementally.

    Each micro-batch reduces its changes to the last one per key (by seq) and
    writes that delta under its batch folder; every ``compact_every`` batches
    the deltas so far are folded into one compacted table, so reading the
    current table costs one compaction plus a few deltas. The current table
    is the base snapshot keys merged with the applied changes by highest seq,
    removals kept as tombstones, so a late change loses to a higher seq that
    arrived first and a redelivered change is applied once. A replayed batch
    rewrites the same folders with the same rows.
    """
    snap = store.snapshot_exports(spark, root).select("table_id", F.col("started_at").alias("snap_at"))
    feed = stream_source(spark, source, store.item_changes(spark, root).schema, batch_bytes)
    taken = (feed.join(snap, "table_id")
             .where(F.col("changed_at") >= F.col("snap_at"))
             .select("table_id", "pk", "sk", "seq", "op"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_once(_last_per_key(batch), _batch_folder(out + "/deltas", batch_id))
        if compact_every and batch_id % compact_every == compact_every - 1:
            folded = applied_changes(spark, out, upto=batch_id)
            _write_once(folded, f"{out}/compacted/upto={batch_id}")

    w = taken.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The merged current table: snapshot keys updated by all applied changes."""
    base = keys_mod.snapshot_keys(spark, root).select("table_id", "pk", "sk", "line_id")
    last = applied_changes(spark, out).select("table_id", "pk", "sk", F.struct("seq", "op").alias("last"))
    s, c = base.alias("s"), last.alias("c")
    cond = (F.col("s.table_id") == F.col("c.table_id")) & (F.col("s.pk") == F.col("c.pk")) \
        & F.col("s.sk").eqNullSafe(F.col("c.sk"))
    m = s.join(c, cond, "full")
    touched = F.col("c.last").isNotNull()
    return (m.where(~touched | (F.col("c.last.op") != "REMOVE"))
            .select(F.coalesce("s.table_id", "c.table_id").alias("table_id"),
                    F.coalesce("s.pk", "c.pk").alias("pk"),
                    F.when(touched, F.col("c.sk")).otherwise(F.col("s.sk")).alias("sk"),
                    F.when(touched, F.lit("change")).otherwise(F.lit("snapshot")).alias("origin"),
                    F.when(~touched, F.col("s.line_id")).alias("line_id"),
                    F.when(touched, F.col("c.last.seq")).alias("seq")))


def stream_change_feed_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Reads the whole change feed as a stream into the merged current table."""
    run = new_run_folder(spark, "change_feed")
    _drain(run_change_feed_to_table(spark, root, f"{root.rstrip('/')}/item_changes.parquet",
                                    run + "/out", run + "/checkpoint"))
    return current_table(spark, root, run + "/out")


# --- windowed counts -------------------------------------------------------

LATENESS_S = 3600
ON_TIME_SCHEMA = "change_id long, window_start timestamp, table_id long, op string, arrived_at timestamp"


def run_on_time_changes(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes, for each micro-batch, its distinct changes that reached the feed at most an
    hour after they were applied, with the UTC hour they belong to.

    Whether a record counts depends on that record alone and not on a watermark, so files
    may land in any order. Nothing is kept between batches; repeats across them are removed
    by change id in ``hourly_counts``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
        _write_once(batch.where(late <= LATENESS_S * 1000000).dropDuplicates(["change_id"])
                    .select("change_id", changes.utc_hour_start(F.col("changed_at")).alias("window_start"),
                            "table_id", "op", "arrived_at"), _batch_folder(out, batch_id))

    w = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def hourly_counts(spark: SparkSession, out: str, closed_only: bool = False) -> DataFrame:
    """Changes per UTC hour, table and operation over all micro-batches, each change once.

    While the feed still runs, ``closed_only`` leaves out the hours that can change: those
    whose records may still be on time, judged by the latest arrival so far. This holds
    for feeds whose files land in order of arrival."""
    seen = read_batches(spark, out, ON_TIME_SCHEMA)
    if closed_only:
        newest = seen.agg(F.max(F.unix_seconds("arrived_at"))).first()[0] or 0
        seen = seen.where(F.unix_seconds("window_start") + 3600 + LATENESS_S < newest)
    return (seen.dropDuplicates(["change_id"]).groupBy("window_start", "table_id", "op")
            .agg(F.count(F.lit(1)).alias("n_changes")))


def change_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change counts over the whole feed, read as a stream."""
    run = new_run_folder(spark, "hourly")
    feed = stream_source(spark, f"{root.rstrip('/')}/item_changes.parquet", store.item_changes(spark, root).schema)
    _drain(run_on_time_changes(feed, run + "/out", run + "/checkpoint"))
    return hourly_counts(spark, run + "/out")


# Registers of a day's sketch, as a power of 2: a standard error under 1%.
SKETCH_SIZE = 14
SKETCH_SCHEMA = "day date, table_id long, keys binary"


def run_daily_key_sketches(feed: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Writes, for each micro-batch, a sketch of the distinct keys changed per UTC day and
    table. Sketches merge in any order, so late and repeated records need no watermark."""
    def write(batch: DataFrame, batch_id: int) -> None:
        key = F.xxhash64(F.to_json(F.struct("pk", "sk"), {"ignoreNullFields": "false"}))
        _write_once(batch.groupBy(changes.utc_day(F.col("changed_at")).alias("day"), "table_id")
                    .agg(F.hll_sketch_agg(key, SKETCH_SIZE).alias("keys")), _batch_folder(out, batch_id))

    return (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def daily_key_estimates(spark: SparkSession, out: str) -> DataFrame:
    """Estimated distinct keys per day and table from the sketches of all micro-batches."""
    return (read_batches(spark, out, SKETCH_SCHEMA).groupBy("day", "table_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("approx_keys")))


def stream_distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys changed per UTC day and table, reading the
    change feed as a stream; every record counts."""
    run = new_run_folder(spark, "daily_keys")
    source = f"{root.rstrip('/')}/item_changes.parquet"
    feed = stream_source(spark, source, store.item_changes(spark, root).schema)
    _drain(run_daily_key_sketches(feed, run + "/out", run + "/checkpoint"))
    return daily_key_estimates(spark, run + "/out")


# --- attributes appearing in changed items ---------------------------------

ATTRIBUTE_SCHEMA = "table_id long, change_id long, seq long, changed_at timestamp, attributes array<string>"


def run_first_seen_attributes(spark: SparkSession, root: str, source: str, out: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follows which top-level attributes the decodable change images hold.

    Each micro-batch writes the attributes of its distinct changes into its own folder.
    Records can come late, repeated or in any order: repeats are removed by change id
    when the folders are read together. An attribute that no batch had before is written
    as an alert row; the alerts are also the list of known attributes."""
    tags = store.tag_table(spark, root)
    feed = (stream_source(spark, source, store.item_changes(spark, root).schema)
            .where(F.col("new_image").isNotNull()))
    parsed = store.parse_text(feed.select("change_id", "table_id", "seq", "changed_at", "new_image"),
                              tags, text_col="new_image", tagged=True, canon=False, keep_text=False)
    names = F.array_distinct(F.transform(F.filter("nodes", lambda x: x["depth"] == 1), lambda x: x["name"]))
    held = (parsed.where(F.col("status") == "ok")
            .select("table_id", "change_id", "seq", "changed_at", names.alias("attributes")))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = _batch_folder(out + "/changes", batch_id)
        _write_once(batch.dropDuplicates(["change_id"]), path)
        known = (read_batches(spark, out + "/alerts", "table_id long, attribute string, batch_id long", keep_batch=True)
                 .where(F.col("batch_id") < batch_id) if batch_id and catalog.path_exists(spark, out + "/alerts")
                 else spark.createDataFrame([], "table_id long, attribute string"))
        new = (spark.read.schema(ATTRIBUTE_SCHEMA).parquet(path)
               .select("table_id", F.explode("attributes").alias("attribute")).distinct())
        _write_once(new.join(known.select("table_id", "attribute"), ["table_id", "attribute"], "left_anti"),
                    _batch_folder(out + "/alerts", batch_id))

    w = held.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def first_seen_state(spark: SparkSession, out: str) -> DataFrame:
    """Per table and attribute, the first change that held it and how many did, over all
    micro-batches."""
    if not catalog.path_exists(spark, out + "/changes"):
        return spark.createDataFrame([], "table_id long, attribute string, first_seq long, "
                                         "first_changed_at timestamp, n_changes long")
    return (read_batches(spark, out + "/changes", ATTRIBUTE_SCHEMA).dropDuplicates(["change_id"])
            .select("table_id", "seq", "changed_at", F.explode("attributes").alias("attribute"))
            .groupBy("table_id", "attribute")
            .agg(F.min(F.struct("seq", "changed_at")).alias("f"), F.count(F.lit(1)).alias("n_changes"))
            .select("table_id", "attribute", F.col("f.seq").alias("first_seq"),
                    F.col("f.changed_at").alias("first_changed_at"), "n_changes"))


def first_seen_attributes(spark: SparkSession, root: str) -> DataFrame:
    """First appearance of every top-level attribute in changed items, from
    the change feed read as a stream."""
    run = new_run_folder(spark, "first_seen")
    _drain(run_first_seen_attributes(spark, root, f"{root.rstrip('/')}/item_changes.parquet",
                                     run + "/out", run + "/checkpoint"))
    return first_seen_state(spark, run + "/out")
