"""Attribute profiles kept from one export to the next.

The lines of a completed export never change, so each export is parsed and profiled once.
Its partial profile (counts and maxima per path, spelling and kind) stays in a folder, and
reports over many exports merge the stored rows instead of parsing their dumps again.

The folder holds ``attributes/run=...`` with the partial profiles of a run and
``exports/run=...`` with the exports it covered. The second is written last: a run that was
stopped before leaves no exports, so its rows are never read and the next run profiles
those exports again. An export that two runs covered at once counts from the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.operators import profile, scan
from itemlake.plans import catalog
from itemlake.sources import staging, store

EXPORT_SCHEMA = "export_id long, table_id long, started_at timestamp, run string"
ATTRIBUTE_SCHEMA = ("export_id long, table_id long, path string, spelling string, kind string, n_items long, "
                    "n_present long, max_int_digits int, max_scale int, has_exp boolean, depth int, run string")
KEYS = ("export_id", "table_id")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if catalog.path_exists(spark, path) else spark.createDataFrame([], schema)


def profiled_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The exports with a stored profile: export_id, table_id, started_at and the run that holds it."""
    return (_read(spark, f"{folder}/exports", EXPORT_SCHEMA).groupBy("export_id", "table_id")
            .agg(F.min("run").alias("run"), F.min("started_at").alias("started_at")))


def add_exports(spark: SparkSession, root: str, folder: str) -> int:
    """Profiles the completed exports of the store at ``root`` that ``folder`` doesn't have
    yet, and only these. Returns how many there were."""
    new = (store.completed_exports(spark, root).select("export_id", "table_id", "started_at", "encoding")
           .join(profiled_exports(spark, folder).select("export_id"), "export_id", "left_anti"))
    new = staging.stage(new, "new-exports")
    count = new.count()
    if count:
        run = f"run={staging.new_run_id()}"
        items = scan.parsed_lines(spark, root, new, canon=False).where(F.col("status") == "ok")
        profile.partial_profile(items, KEYS).write.parquet(f"{folder}/attributes/{run}")
        new.drop("encoding").write.parquet(f"{folder}/exports/{run}")
    return count


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The partial profiles of all exports in ``folder``, with each export's start."""
    return _read(spark, f"{folder}/attributes", ATTRIBUTE_SCHEMA).join(
        profiled_exports(spark, folder), ["export_id", "table_id", "run"]).drop("run")


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and attribute path over all stored exports: its type over all their items,
    how many exports and items have it, and the first and the last export that do."""
    stored = stored_profiles(spark, folder)
    types = profile.infer(profile.merged_profile(stored)).select("table_id", "path", "type", "is_choice")
    when = F.struct("started_at", "export_id")
    seen = (stored.groupBy("table_id", "path")
            .agg(F.count_distinct("export_id").alias("n_exports"), F.sum("n_present").alias("n_items"),
                 F.min(when).alias("first"), F.max(when).alias("last")))
    return (types.join(seen, ["table_id", "path"])
            .select("table_id", "path", "type", "is_choice", "n_exports", "n_items",
                    F.col("first.export_id").alias("first_export_id"), F.col("last.export_id").alias("last_export_id")))


def attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes each table has had, from its first completed export to its last."""
    folder = f"{staging.output_root(spark)}/_profiles/{staging.new_run_id()}"
    add_exports(spark, root, folder)
    return history(spark, folder)
