"""The change feed as an audit trail of attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.operators import changes, ordered
from itemlake.sources import staging, store


def item_states(spark: SparkSession, root: str) -> DataFrame:
    """Each change once with the item it left behind: ``attributes`` maps names to a value's
    text and a digest that is the same for equal values. A removal leaves no attributes. An
    insertion or modification without a decodable image leaves no row."""
    feed = changes.distinct_changes(spark, root, with_image=True).drop("arrived_at")
    removal = F.col("op") == "REMOVE"
    parsed = store.parse_text(feed.withColumn("new_image", F.when(removal, F.lit("{}")).otherwise(F.col("new_image"))),
                              store.tag_table(spark, root), "new_image", True, canon=False, keep_text=False,
                              equal=True)
    top = F.filter("nodes", lambda n: n["depth"] == 1)
    return parsed.where(F.col("status") == "ok").select(
        "change_id", *changes.KEY, "seq", "changed_at",
        F.map_from_entries(F.transform(top, lambda n: F.struct(
            n["name"], F.struct(n["text"].alias("text"), F.sha2(n["equal"], 256).alias("digest"))))).alias("attributes"))


def attribute_change_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per change and top-level attribute that the change added, removed or gave another
    value, with the old and the new value's text (NULL for nulls and containers). Changes follow
    each other by seq, then change_id, so arrival order and repeated delivery don't matter. A
    key's first change has nothing to be compared with and gives no rows."""
    states = staging.stage(item_states(spark, root), "item-states")
    steps = ordered.with_next(states, changes.KEY, F.col("seq"), ["change_id", "changed_at", "attributes"],
                              ties=["change_id"]).where(F.col("next_change_id").isNotNull())
    both = F.map_zip_with("attributes", "next_attributes", lambda _, old, new: F.struct(
        F.when(old.isNull(), "added").when(new.isNull(), "removed")
        .when(old["digest"] != new["digest"], "changed").alias("change"),
        old["text"].alias("old_value"), new["text"].alias("new_value")))
    return (steps.select(F.col("next_change_id").alias("change_id"), *changes.KEY,
                         F.col("next_changed_at").alias("changed_at"),
                         F.explode(F.map_filter(both, lambda _, step: step["change"].isNotNull()))
                         .alias("attribute", "step"))
            .select("change_id", *changes.KEY, "changed_at", "attribute", "step.*"))
