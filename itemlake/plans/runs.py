"""Publishing export runs in order, and the kinds of record of single-table designs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import names
from itemlake.operators import scan, shapes
from itemlake.plans import catalog, export
from itemlake.sources import staging, store


def publish_export_runs(spark: SparkSession, root: str, db: str | None = None) -> DataFrame:
    """Publishes each export run's lines in the order in which the runs started, and reports each
    run's outcome. A target keeps the store table it belongs to among its properties, and a run
    of another store table leaves it alone. The earlier rows stay readable until the new ones are
    written. Targets lie in the database ``db``; by default a new one, where no name is taken yet.

    All runs are parsed in one pass; the report has one row per run."""
    db = db or "runs_" + catalog.new_run_id().replace("-", "_").lower()
    parsed = staging.stage(scan.corrupt_text_only(scan.parsed_lines(spark, root, canon=False, keep_line=True, even=True)),
                           "runs", ["export_id"])
    scan.quarantine(parsed).write.partitionBy("export_id").parquet(staging.quarantine_folder(spark, "runs"))
    valid = parsed.where(F.col("status") == "ok")
    counts = {r["export_id"]: r["count"] for r in valid.groupBy("export_id").count().collect()}
    schemas = export.discovered_schemas(valid, "export_id")
    target = names.target_table_name(F.col("table_name")).alias("target_name")
    runs = (store.export_runs(spark, root).join(store.source_tables(spark, root), "table_id", "left")
            .select("export_id", "table_id", target, "status", "started_at")
            .orderBy("started_at", "export_id").drop("started_at").collect())
    report = []
    for export_id, table_id, name, status in runs:
        holder = catalog.table_source(spark, name, db) if name else {}
        rows, replaced = 0, None
        if status != "COMPLETED":
            outcome = "failed"
        elif not counts.get(export_id):
            outcome = "empty"
        elif holder.get(catalog.SOURCE_TABLE, table_id) != table_id:
            outcome = "name_taken"
        else:
            outcome, replaced = "published", holder.get(catalog.SOURCE_EXPORT)
            _, rows, _ = export.export_discovered(
                valid.where(F.col("export_id") == F.lit(export_id)), name, schemas.get(export_id, []), db=db,
                properties={catalog.SOURCE_TABLE: str(table_id), catalog.SOURCE_EXPORT: str(export_id)})
        report.append((export_id, table_id, name, outcome, rows, replaced))
    current = {name: catalog.table_source(spark, name, db).get(catalog.SOURCE_EXPORT)
               for _, _, name, outcome, _, _ in report if outcome == "published"}
    return spark.createDataFrame(
        [(*row, row[3] == "published" and current[row[2]] == row[0]) for row in report],
        "export_id long, table_id long, target_name string, outcome string, rows_written long, "
        "replaced_export_id long, is_current boolean")


def publish_entity_tables(spark: SparkSession, root: str, db: str = "entities") -> DataFrame:
    """Publishes one table per kind of record of each single-table design in ``mixed_items``,
    with one row per item and one column per attribute that the kind has. Kinds are clusters of
    similar attribute sets. Corrupt lines go to a quarantine folder with their text. Returns one
    row per published column. Items without attributes have nothing to publish."""
    lines = store.read_table(spark, root, "mixed_items").select(F.col("item_id").alias("line_id"), "table_id", "line")
    parsed = staging.stage(store.parse_text(store.evenly(lines, "table_id"), {}, tagged=False, canon=False), "mixed",
                           ["table_id"])
    (parsed.where(F.col("status") != "ok").select("line_id", "table_id", F.col("status").alias("reason"), "line")
     .write.partitionBy("table_id").parquet(staging.quarantine_folder(spark, "mixed")))
    items = parsed.where((F.col("status") == "ok") & (F.col("n_attributes") > 0)).drop("line", "plain", "canon")
    kinds = shapes.clustered_shapes(items).select("table_id", "names", "cluster")
    # A kind's name can be very long, so its table is named by a digest.
    table = F.concat(F.lit("table_"), F.col("table_id"), F.lit("_"), F.substring(F.sha2("cluster", 256), 1, 16))
    sorted_items = staging.stage(items.withColumn("names", shapes.shape_names()).join(kinds, ["table_id", "names"])
                                 .withColumn("entity", table), "entities", ["entity"])
    schemas = export.discovered_schemas(sorted_items, "entity")
    found = sorted_items.select("entity", "table_id", "cluster").distinct().collect()

    def publish(kind) -> list[tuple]:
        entity, table_id, cluster = kind
        _, rows, stats = export.export_discovered(sorted_items.where(F.col("entity") == F.lit(entity)), entity,
                                                  schemas[entity], policy="any", db=db)
        types = {r["path"]: (r["type"], r["is_choice"]) for r in schemas[entity]}
        return [(table_id, cluster, st["path"], *types[st["path"]], rows, st["n_published"]) for st in stats]

    with ThreadPoolExecutor(export.EXPORT_THREADS) as pool:
        report = [row for part in pool.map(publish, found) for row in part]
    return spark.createDataFrame(report, "table_id long, cluster string, column string, type string, "
                                         "is_choice boolean, n_rows long, n_non_null long")
