"""Loading a store table into a table that the catalog already defines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.functions import casts, itemjson
from itemlake.plans import catalog, export
from itemlake.sources import store


def held_values(dt: T.DataType, path: str) -> dict[str, Callable[[Column], Column]]:
    """For a value of type ``dt`` at ``path`` and for every path below it (in profile form): from the
    value to the number of values held there."""
    out = {path: lambda v: F.when(v.isNotNull(), 1).otherwise(0)}
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            below = held_values(f.dataType, f"{path}.{itemjson.profile_segment(f.name)}")
            out |= {p: lambda v, count=count, name=f.name: count(v[name]) for p, count in below.items()}
    if isinstance(dt, T.ArrayType):
        out |= {p: lambda v, count=count: F.coalesce(F.aggregate(v, F.lit(0), lambda n, x: n + count(x)), F.lit(0))
                for p, count in held_values(dt.elementType, path + "[]").items()}
    return out


def values_at(path: str) -> Column:
    """How many values other than null an item's ``nodes`` hold at ``path``."""
    return F.size(F.filter("nodes", lambda n: (n["ppath"] == F.lit(path)) & (n["kind"] != "null")))


def load_catalog_table(spark: SparkSession, root: str, table_id: int, table: str, db: str | None = None,
                       id_column: str = "line_id") -> DataFrame:
    """Appends one store table's snapshot items to ``db.table``, whose definition alone decides
    names and types, at every depth, and returns the table.

    Attributes are found by name, ignoring case; of several spellings the first non-null one in
    code-point order counts. Values that don't fit a type are NULL in their place. A column
    ``id_column`` gets the item's line id. Corrupt lines go to a quarantine folder, and a report
    with a row per path tells how many values the items held there and how many were lost. Nothing
    is loaded if there are no valid items."""
    schema = spark.table(catalog.qualified(spark, table, db)).schema
    parsed = export.stage_lines(spark, root, store.snapshot_exports(spark, root).where(F.col("table_id") == F.lit(table_id)))
    valid = parsed.where(F.col("status") == "ok")
    if valid.isEmpty():
        return spark.table(catalog.qualified(spark, table, db))
    export.write_quarantine(parsed, table)
    attributes = [f for f in schema.fields if f.name != id_column]
    values = [F.col("line_id").cast(f.dataType).alias(f.name) if f.name == id_column
              else casts.cast_member(F.col("nodes"), F.lit(0), f.name, f.dataType).alias(f.name) for f in schema.fields]
    counts = {}
    for f in attributes:
        counts |= {path: count(F.col(export.quoted(f.name))) for path, count in held_values(f.dataType, itemjson.profile_segment(f.name)).items()}
    seen, metrics = Observation(), []
    for k, (path, count) in enumerate(counts.items()):
        metrics += [F.sum(count).alias(f"loaded{k}"), F.sum(values_at(path)).alias(f"found{k}")]
    rows = valid.select("nodes", *values).observe(seen, *metrics).drop("nodes")
    catalog.write_catalog_table(rows, table, db)
    report = [(table_id, path, seen.get[f"found{k}"], seen.get[f"found{k}"] - seen.get[f"loaded{k}"]) for k, path in enumerate(counts)]
    (spark.createDataFrame(report, "table_id long, path string, n_values long, n_lost long").coalesce(1)
     .write.json(f"{catalog.publish_root(spark)}/_reports/{table}/run-{catalog.new_run_id()}"))
    return spark.table(catalog.qualified(spark, table, db))
