"""Finding which attributes hold keys of other tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.operators import keys, scan
from itemlake.sources import staging, store


def profile_path(name: Column) -> Column:
    """The profile path of a top-level attribute: lower-cased, in backticks if it holds
    characters other than a-z, 0-9 and ``_``."""
    low = F.lower(name)
    return F.when(low.rlike(r"^[a-z0-9_]*\z"), low).otherwise(
        F.concat(F.lit("`"), F.replace(low, F.lit("`"), F.lit("``")), F.lit("`")))


def discover_references(spark: SparkSession, root: str) -> DataFrame:
    """Per table, path and referenced table: how many distinct strings at the path, at any
    depth, are partition keys of the referenced table. A table's own key attribute isn't
    compared with the table's own keys.

    Both sides are reduced to distinct values before they meet, so a value met in millions of
    items is one row per path, and a join key has at most as many rows as there are paths."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    held = F.array_distinct(F.transform(F.filter("nodes", lambda n: n["kind"] == "string"), lambda n: F.struct(
        n["ppath"].alias("path"), n["text"].alias("value"))))
    values = staging.stage(items.select("table_id", F.explode(held).alias("v")).select("table_id", "v.*").distinct(),
                           "path-values")
    referenced = (keys.with_keys(spark, root, items)
                  .select(F.col("table_id").alias("ref_table_id"), F.col("pk").alias("value")).distinct())
    own = store.source_tables(spark, root).select(
        "table_id", profile_path(F.col("pk_attr")).alias("path"), F.col("table_id").alias("ref_table_id"))
    matched = (values.join(referenced, "value")
               .groupBy("table_id", "path", "ref_table_id").agg(F.count(F.lit(1)).alias("n_matched"))
               .join(own, ["table_id", "path", "ref_table_id"], "left_anti"))
    total = values.groupBy("table_id", "path").agg(F.count(F.lit(1)).alias("n_values"))
    return matched.join(total, ["table_id", "path"]).select(
        "table_id", "path", "ref_table_id", "n_values", "n_matched",
        (F.col("n_matched") / F.col("n_values")).alias("share"))
