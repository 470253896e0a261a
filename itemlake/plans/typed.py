"""Publishing frames that already have column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from itemlake.functions import names
from itemlake.plans import catalog
from itemlake.plans.export import quoted

REPORT = "column string, kept boolean, n_rows long, n_non_null long, n_lost long"


def export_typed(df: DataFrame, target: str, policy: str = "strict", db: str | None = None) -> DataFrame:
    """Publishes ``df`` as ``target`` with the names, order and types of its columns. Those whose names
    fail ``policy`` exist, but read NULL. Nothing is parsed or discovered: both sides are counted on the
    one pass that writes.

    Returns one row per column: whether its values are kept, the rows published, the values it
    held and how many of them are lost. Without rows nothing is published, an earlier target stays as it
    is, and the report is empty."""
    spark = df.sparkSession
    if df.isEmpty():
        return spark.createDataFrame([], REPORT)
    kept = spark.createDataFrame([(k, c) for k, c in enumerate(df.columns)], "k int, name string").where(names.passes(F.col("name"), policy))
    kept = {r["k"] for r in kept.collect()}
    before, after = Observation(), Observation()

    def counts() -> list:
        return [F.count(F.lit(1)).alias("rows"), *(F.count(F.col(quoted(c))).alias(f"c{k}") for k, c in enumerate(df.columns))]

    rows = df.observe(before, *counts()).select(*[
        (F.col(quoted(f.name)) if k in kept else F.lit(None).cast(f.dataType)).alias(f.name) for k, f in enumerate(df.schema.fields)])
    catalog.full_refresh(rows.observe(after, *counts()), target, db=db)
    held, published = before.get, after.get
    return spark.createDataFrame([(c, k in kept, published["rows"], held[f"c{k}"], held[f"c{k}"] - published[f"c{k}"])
                                  for k, c in enumerate(df.columns)], REPORT)


def export_events(spark, root: str, target: str = "events") -> DataFrame:
    """Publishes the table of events, which has column types, and reports what the column rules cost."""
    return export_typed(spark.read.parquet(f"{root}/events.parquet"), target)
