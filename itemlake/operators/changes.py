"""The store's change feed: de-duplication, per-key state, history, lateness
and ordering reports, and merging the feed into exported snapshots.

Per-key state is computed with aggregations (``max_by`` on seq), not with
windows, wherever the result needs one row per key: aggregations combine
partially on the map side, so a key that changes far more often than the
others does not land whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.operators import keys as keys_mod
from itemlake.operators import ordered, scan
from itemlake.plans import catalog
from itemlake.sources import store

KEY = ["table_id", "pk", "sk"]
FIELDS = ["change_id", "table_id", "seq", "op", "pk", "sk", "changed_at", "arrived_at"]
MICROS_PER_HOUR = 3600 * 1000000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def distinct_changes(spark: SparkSession, root: str, with_image: bool = False,
                     table_id: int | None = None) -> DataFrame:
    """Each change once, however often it was delivered; only those of one table when given."""
    cols = FIELDS + (["new_image"] if with_image else [])
    feed = store.item_changes(spark, root).select(*cols)
    if table_id is not None:
        feed = feed.where(F.col("table_id") == F.lit(table_id))
    return feed.dropDuplicates(["change_id"])


def dedupe_change_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per change_id with the record's fields and its delivery count."""
    ch = store.item_changes(spark, root)
    return (ch.groupBy("change_id")
            .agg(*[F.any_value(c).alias(c) for c in FIELDS[1:]],
                 F.count(F.lit(1)).alias("n_copies"))
            .select(*FIELDS, "n_copies"))


def _last_change(df: DataFrame) -> DataFrame:
    return (df.groupBy(*KEY)
            .agg(F.max_by(F.struct("op", "seq", "changed_at"), "seq").alias("last"),
                 F.count(F.lit(1)).alias("n_changes")))


def current_state_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """The last known state of every key the feed touched, from the feed alone."""
    last = _last_change(distinct_changes(spark, root))
    return last.select(*KEY, F.col("last.op").alias("last_op"), F.col("last.seq").alias("last_seq"),
                       F.col("last.changed_at").alias("last_changed_at"),
                       (F.col("last.op") != "REMOVE").alias("alive"), "n_changes")


def point_in_time_state(spark: SparkSession, root: str,
                        as_of: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
                        ) -> DataFrame:
    """Keys alive at ``as_of``: per key, the change with the highest seq among
    those applied at or before ``as_of``, when it is not a removal."""
    micros = int(as_of.timestamp() * 1000000)
    ch = distinct_changes(spark, root).where(F.unix_micros("changed_at") <= F.lit(micros))
    last = _last_change(ch)
    return (last.where(F.col("last.op") != "REMOVE")
            .select(*KEY, F.col("last.seq").alias("seq"), F.col("last.changed_at").alias("changed_at")))


def item_version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per change with the span in which that version held: until the
    key's next change by seq.

    The next change is found within chunks of each key's seq range, so a key
    that changes far more often than the others is split over many tasks.
    """
    ch = distinct_changes(spark, root).select("seq", *KEY, "op", "changed_at")
    nxt = ordered.with_next(ch, KEY, F.col("seq"), ["changed_at"])
    return nxt.select("seq", *KEY, "op", F.col("changed_at").alias("valid_from"),
                      F.col("next_changed_at").alias("valid_to"),
                      F.col("next_order").isNull().alias("is_current"),
                      (F.col("op") == "REMOVE").alias("is_deleted"))


def late_change_report(spark: SparkSession, root: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per table: changes, late changes (more than ``late_after_s`` between
    being applied and reaching the feed), their share and the largest delay."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("changed_at")) / F.lit(1e6)
    return (distinct_changes(spark, root).withColumn("delay", delay)
            .groupBy("table_id")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_if(F.col("delay") > late_after_s).alias("n_late"),
                 F.max("delay").alias("max_delay_s"))
            .select("table_id", "n_changes", "n_late",
                    (F.col("n_late") / F.col("n_changes")).alias("share_late"), "max_delay_s"))


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that reached the feed after a later change (higher seq) of the
    same key, with the highest seq among those that overtook them.

    The running maximum of seq by arrival is computed within chunks of each
    key's arrival range and carried across chunks, so a hot key is split over
    many tasks.
    """
    ch = distinct_changes(spark, root).select("seq", *KEY, "arrived_at")
    before = ordered.with_max_before(ch, KEY, F.unix_micros("arrived_at"), "seq", "before")
    return (before.where(F.col("before") > F.col("seq"))
            .select("seq", *KEY, "arrived_at", F.col("before").alias("overtaken_by")))


def hottest_changed_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most changes; ties by table_id, pk, then sk with
    NULL first."""
    counts = distinct_changes(spark, root).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_changes"))
    order = [F.col("n_changes").desc(), F.col("table_id").asc(), F.col("pk").asc(),
             F.col("sk").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *KEY, "n_changes")


def daily_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changes per table and UTC day by operation, and distinct keys changed."""
    ch = distinct_changes(spark, root)
    return (ch.groupBy(utc_day(F.col("changed_at")).alias("day"), "table_id")
            .agg(F.count_if(F.col("op") == "INSERT").alias("n_insert"),
                 F.count_if(F.col("op") == "MODIFY").alias("n_modify"),
                 F.count_if(F.col("op") == "REMOVE").alias("n_remove"),
                 F.count_distinct(F.struct("pk", "sk")).alias("n_keys")))


def _key_join(a: DataFrame, b: DataFrame) -> Column:
    return (a["table_id"] == b["table_id"]) & (a["pk"] == b["pk"]) & a["sk"].eqNullSafe(b["sk"])


def applicable_changes(spark: SparkSession, root: str, with_image: bool = False,
                       table_id: int | None = None) -> DataFrame:
    """Distinct changes of tables with a COMPLETED export, applied at or after
    the start of that table's snapshot export."""
    snap = store.snapshot_exports(spark, root).select("table_id", F.col("started_at").alias("snap_at"))
    return (distinct_changes(spark, root, with_image, table_id).join(snap, "table_id")
            .where(F.col("changed_at") >= F.col("snap_at")).drop("snap_at"))


def merge_change_feed(spark: SparkSession, root: str, table: str = "current_keys") -> DataFrame:
    """Each table's snapshot brought up to date by its change feed, written
    as the published table ``table``: one row per key alive at the end, from
    the snapshot or from its last change."""
    return catalog.full_refresh(merged_keys(spark, root), table)


def merged_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keys alive after applying the change feed to each table's
    snapshot (see ``merge_change_feed``), as a frame."""
    snap = keys_mod.snapshot_keys(spark, root).select(*KEY, "line_id")
    last = _last_change(applicable_changes(spark, root)).select(*KEY, "last")
    s, c = snap.alias("s"), last.alias("c")
    m = s.join(c, _key_join(s, c), "full")
    from_change = F.col("c.last").isNotNull()
    return (m.where(~from_change | (F.col("c.last.op") != "REMOVE"))
            .select(F.coalesce("s.table_id", "c.table_id").alias("table_id"),
                    F.coalesce("s.pk", "c.pk").alias("pk"),
                    F.when(from_change, F.col("c.sk")).otherwise(F.col("s.sk")).alias("sk"),
                    F.when(from_change, F.lit("change")).otherwise(F.lit("snapshot")).alias("origin"),
                    F.when(~from_change, F.col("s.line_id")).alias("line_id"),
                    F.when(from_change, F.col("c.last.seq")).alias("seq")))


def current_items(spark: SparkSession, root: str, table_id: int, paths: list[str]) -> DataFrame:
    """The merged current item of every alive key of one table, with the
    decoded ``nodes`` of its values at ``paths``.

    A change image that does not decode leaves the key's previous item in
    place: the item is the last decodable INSERT or MODIFY image after the
    key's last removal, else the snapshot line when no removal was taken.
    """
    tags = store.tag_table(spark, root)
    attributes = {path.split(".")[0] for path in paths} | keys_mod.key_attributes(spark, root)
    items = scan.valid_snapshot_items(spark, root, [table_id], canon=False, attributes=attributes)
    snap = (keys_mod.with_keys(spark, root, items)
            .groupBy(*KEY).agg(F.max_by(F.struct("line_id", "nodes"), "line_id").alias("snap")))
    ch = applicable_changes(spark, root, with_image=True, table_id=table_id)
    upserts = ch.where(F.col("op").isin("INSERT", "MODIFY"))
    parsed = store.parse_text(upserts.select(*KEY, "seq", "new_image"), tags, text_col="new_image",
                              tagged=True, canon=False, keep_text=False, attributes=attributes)
    good = parsed.where(F.col("status") == "ok").select(*KEY, "seq", "nodes")
    per_key = (ch.select(*KEY, "seq", "op", F.lit(None).cast(good.schema["nodes"].dataType).alias("nodes"),
                         F.lit(False).alias("good"))
               .unionByName(good.withColumn("op", F.lit("IMAGE")).withColumn("good", F.lit(True)))
               .groupBy(*KEY)
               .agg(F.max_by(F.struct("op", "seq"), F.when(~F.col("good"), F.col("seq")))
                    .alias("last"),
                    F.max(F.when(F.col("op") == "REMOVE", F.col("seq"))).alias("removed_seq"),
                    F.max_by(F.struct("seq", "nodes"), F.when(F.col("good"), F.col("seq"))).alias("img")))
    s, c = snap.alias("s"), per_key.alias("c")
    m = s.join(c, _key_join(s, c), "full")
    touched = F.col("c.last").isNotNull()
    alive = ~touched | (F.col("c.last.op") != "REMOVE")
    img_ok = F.col("c.img.seq").isNotNull() & (
        F.col("c.removed_seq").isNull() | (F.col("c.img.seq") > F.col("c.removed_seq")))
    nodes = (F.when(img_ok, F.col("c.img.nodes"))
             .when(F.col("c.removed_seq").isNull(), F.col("s.snap.nodes")))
    return (m.where(alive)
            .select(F.coalesce("s.table_id", "c.table_id").alias("table_id"),
                    F.coalesce("s.pk", "c.pk").alias("pk"),
                    F.when(touched, F.col("c.sk")).otherwise(F.col("s.sk")).alias("sk"),
                    F.when(touched, F.lit("change")).otherwise(F.lit("snapshot")).alias("origin"),
                    F.when(~touched, F.col("s.snap.line_id")).alias("line_id"),
                    F.when(touched, F.col("c.last.seq")).alias("seq"),
                    nodes.alias("nodes")))


# Reference SQL (DuckDB dialect, over the store tables registered as views)
# stating what the change-feed reports return; tests compare the reports
# with these.

DISTINCT_CHANGES_SQL = """
SELECT change_id, any_value(table_id) AS table_id, any_value(seq) AS seq, any_value(op) AS op,
       any_value(pk) AS pk, any_value(sk) AS sk, any_value(changed_at) AS changed_at,
       any_value(arrived_at) AS arrived_at, count(*) AS n_copies
FROM item_changes GROUP BY change_id"""

DEDUPE_CHANGE_EVENTS_SQL = DISTINCT_CHANGES_SQL

CURRENT_STATE_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL})
SELECT table_id, pk, sk, arg_max(op, seq) AS last_op, max(seq) AS last_seq,
       arg_max(changed_at, seq) AS last_changed_at, arg_max(op, seq) <> 'REMOVE' AS alive,
       count(*) AS n_changes
FROM d GROUP BY table_id, pk, sk"""

POINT_IN_TIME_STATE_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL}),
l AS (SELECT table_id, pk, sk, arg_max(op, seq) AS op, max(seq) AS seq,
             arg_max(changed_at, seq) AS changed_at
      FROM d WHERE changed_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
      GROUP BY table_id, pk, sk)
SELECT table_id, pk, sk, seq, changed_at FROM l WHERE op <> 'REMOVE'"""

ITEM_VERSION_HISTORY_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL})
SELECT seq, table_id, pk, sk, op, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(seq) OVER w IS NULL AS is_current,
       op = 'REMOVE' AS is_deleted
FROM d WINDOW w AS (PARTITION BY table_id, pk, sk ORDER BY seq)"""

LATE_CHANGE_REPORT_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL}),
x AS (SELECT table_id, (epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 AS delay FROM d)
SELECT table_id, count(*) AS n_changes, count(*) FILTER (WHERE delay > 3600) AS n_late,
       (count(*) FILTER (WHERE delay > 3600)) / count(*) AS share_late,
       max(delay) AS max_delay_s
FROM x GROUP BY table_id"""

OUT_OF_ORDER_CHANGES_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL})
SELECT a.seq, a.table_id, a.pk, a.sk, a.arrived_at, max(b.seq) AS overtaken_by
FROM d a JOIN d b
  ON a.table_id = b.table_id AND a.pk = b.pk AND a.sk IS NOT DISTINCT FROM b.sk
 AND b.seq > a.seq AND b.arrived_at < a.arrived_at
GROUP BY a.seq, a.table_id, a.pk, a.sk, a.arrived_at"""

HOTTEST_CHANGED_KEYS_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL}),
c AS (SELECT table_id, pk, sk, count(*) AS n_changes FROM d GROUP BY table_id, pk, sk)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, table_id, pk, sk NULLS FIRST) AS INTEGER)
       AS rank, table_id, pk, sk, n_changes
FROM c ORDER BY rank LIMIT 10"""

DAILY_CHANGE_SUMMARY_SQL = f"""
WITH d AS ({DISTINCT_CHANGES_SQL})
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, table_id,
       count(*) FILTER (WHERE op = 'INSERT') AS n_insert,
       count(*) FILTER (WHERE op = 'MODIFY') AS n_modify,
       count(*) FILTER (WHERE op = 'REMOVE') AS n_remove,
       count(DISTINCT (pk, sk)) AS n_keys
FROM d GROUP BY ALL"""
