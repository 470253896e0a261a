"""Reports over exported and merged data: load reports, SQL over published
tables, and the domain reports users run on the exported tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import casts, names
from itemlake.operators import changes, profile, project, scan
from itemlake.plans import catalog, export
from itemlake.sources import store


def trimmed_lower(c: Column) -> Column:
    """Lower-cased text without white space at either end."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def load_report(spark: SparkSession, root: str, policy: str = "strict", how: str = "first") -> DataFrame:
    """What an all-tables export with the ``strict`` name policy and the
    ``first`` spelling rule does to each top-level path of each exported table:
    its type, whether it is kept, the items holding a value, and how many of
    those values are published as NULL.

    The export runs (into the ``<database>_<policy>`` database): source
    values are counted in the discovery pass, published and lost values are
    observed on each table's write pass. Paths no spelling of which passes the
    policy are not published, so all their values are lost.
    """
    db = f"{catalog.database(spark)}_{policy}"
    stats: dict = {}
    parsed = export.stage_lines(spark, root, store.snapshot_exports(spark, root))
    export.export_all(spark, root, policy=policy, how=how, db=db, column_stats=stats, parsed=parsed)
    # The exported tables are those with counts. A join with them could gather a table's items in one task.
    valid = parsed.where((F.col("status") == "ok") & F.col("table_id").isin(list(stats)))
    inf = profile.infer(profile.profile(valid)).where(F.col("depth") == 1)
    n = F.col("n")
    source = (profile.top_level_nodes(valid, "table_id")
              .groupBy("table_id", n["ppath"].alias("path"))
              .agg(F.count_if(n["first_nn"]).alias("n_non_null")))
    observed = spark.createDataFrame(
        [(tid, st["path"], st["n_lost"]) for tid, cols in stats.items() for st in cols],
        "table_id long, path string, n_lost_published long")
    return (inf.join(source, ["table_id", "path"], "left")
            .join(observed, ["table_id", "path"], "left")
            .select("table_id", "path", "type",
                    F.col("n_lost_published").isNotNull().alias("kept"),
                    F.coalesce("n_non_null", F.lit(0)).cast("long").alias("n_non_null"),
                    F.coalesce("n_lost_published", "n_non_null", F.lit(0)).cast("long").alias("n_lost")))


def join_published_tables(spark: SparkSession, root: str, orders_table: int = 101,
                          payments_table: int = 109) -> DataFrame:
    """For each published order, its payment attempts and the amount paid
    successfully, by SQL over two published tables."""
    orders = export.export_declared(spark, root, orders_table)
    payments_name = export.target_name_of(spark, root, payments_table) + "_mapped"
    catalog.full_refresh(project.apply_mapping(spark, root, payments_table), payments_name)
    o = catalog.qualified(spark, orders.target_name)
    p = catalog.qualified(spark, payments_name)
    return catalog.query_table(spark, f"""
        SELECT o.order_id, count(p.order_id) AS n_attempts,
               sum(CASE WHEN lower(regexp_replace(p.result, '^\\\\s+|\\\\s+$', '')) = 'ok'
                        THEN p.amount END) AS paid_amount
        FROM (SELECT DISTINCT order_id FROM {o} WHERE order_id IS NOT NULL) o
        LEFT JOIN {p} p ON p.order_id = o.order_id
        GROUP BY o.order_id""")


def payment_success_by_brand(spark: SparkSession, root: str, table_id: int = 109) -> DataFrame:
    """Payment attempts, successes and amount paid per card brand."""
    items = project.table_items(spark, root, table_id, ["card", "result", "amount"])
    nodes = F.col("nodes")
    brand = casts.node_at(nodes, "card.brand")
    result = casts.node_at(nodes, "result")
    amount = casts.cast_node(casts.node_at(nodes, "amount"), casts.T.DecimalType(10, 2))
    ok = trimmed_lower(casts.to_string(result)) == "ok"
    rows = items.select(F.when(brand["kind"] == "string", brand["text"]).alias("brand"),
                        F.coalesce(ok, F.lit(False)).alias("ok"), amount.alias("amount"))
    return (rows.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_if("ok").alias("n_ok"),
                 F.sum(F.when(F.col("ok"), F.col("amount"))).alias("amount_ok"))
            .select("brand", "n_attempts", "n_ok",
                    (F.col("n_ok") / F.col("n_attempts")).alias("ok_share"),
                    F.col("amount_ok").cast("decimal(20,2)").alias("amount_ok")))


def telemetry_daily_device_stats(spark: SparkSession, root: str, table_id: int = 104) -> DataFrame:
    """Readings per device and day: count, mean temperature, peak humidity.

    The aggregation combines partially on the map side, so a device that
    sends most of the readings is pre-summed in every task before the
    shuffle.
    """
    rows = project.match_catalog(spark, root, table_id)
    d = F.substring("ts", 1, 10)
    parts = F.regexp_extract(d, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 0)
    day_ts = F.try_make_timestamp(F.substring(parts, 1, 4).cast("int"), F.substring(parts, 6, 2).cast("int"),
                                  F.substring(parts, 9, 2).cast("int"), F.lit(0), F.lit(0),
                                  F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    day = F.when(parts != "", changes.utc_day(day_ts))
    return (rows.withColumn("day", day).where(F.col("day").isNotNull())
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("temp_c").alias("avg_temp_c"),
                 F.max("humidity").alias("max_humidity")))


def publish_current_orders(spark: SparkSession, root: str, table_id: int = 101) -> DataFrame:
    """The orders table as of the end of the change feed, typed by its
    declarations and published; each run replaces it atomically."""
    decls = project.declarations(spark, root, table_id)
    cur = changes.current_items(spark, root, table_id, [d.source_path for d in decls])
    typed = cur.select(*project.mapped_columns(decls))
    target = export.target_name_of(spark, root, table_id) + "_current"
    return catalog.full_refresh(typed, target)


def inventory_current_stock(spark: SparkSession, root: str, table_id: int = 107) -> DataFrame:
    """Current stock per product and warehouse from the merged inventory."""
    cur = changes.current_items(spark, root, table_id, ["qty", "reserved", "price"])
    nodes = F.col("nodes")

    def num(path, dt):
        return casts.cast_node(casts.node_at(nodes, path), dt)

    qty = num("qty", casts.T.LongType())
    reserved = num("reserved", casts.T.LongType())
    return cur.select(
        F.col("pk").alias("sku"), F.col("sk").alias("warehouse"), qty.alias("qty"),
        reserved.alias("reserved"),
        (qty - F.coalesce(reserved, F.lit(0))).alias("available"),
        num("price", casts.T.DecimalType(12, 2)).alias("price"))


def reencode_tagged_to_plain(spark: SparkSession, root: str) -> DataFrame:
    """Typed-encoding dump lines rewritten as plain JSON lines, written as
    JSON-lines files with one folder per export; returns the lines."""
    lines = scan.reencoded_lines(spark, root)
    path = f"{catalog.publish_root(spark)}/_plain_dumps/run-{catalog.new_run_id()}"
    staged = f"{catalog.checkpoint_root(spark)}/plain-{catalog.new_run_id()}"
    lines.write.parquet(staged)
    staged_df = spark.read.parquet(staged)
    scan.write_plain_json_lines(staged_df, path)
    return staged_df.select("line_id", "table_id", "line")
