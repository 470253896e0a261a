"""Entity types of single-table designs: items grouped by the set of their
top-level attribute names, and shapes clustered by the similarity of those
sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import components, minhash
from itemlake.operators import scan
from itemlake.sources import staging

# Banding for a similarity threshold near 0.5: three hashes per band, forty
# bands; a pair at similarity 0.5 becomes a candidate with probability 0.995.
SHAPE_BANDS, SHAPE_ROWS = 40, 3


def shape_names() -> Column:
    """An item's sorted distinct lower-cased top-level names."""
    return F.array_sort(F.array_distinct(F.transform(
        F.filter("nodes", lambda x: x["depth"] == 1), lambda x: F.lower(x["name"]))))


def item_shapes(items: DataFrame) -> DataFrame:
    """Per table and shape (the sorted distinct lower-cased top-level names):
    the shape's text and its number of items."""
    return (items.groupBy("table_id", shape_names().alias("names"))
            .agg(F.count(F.lit(1)).alias("n_items"))
            .withColumn("shape", F.array_join("names", ",")))


def connected_labels(vertices: DataFrame, edges: DataFrame, group: str, vid: str) -> DataFrame:
    """Smallest vertex id of each vertex's connected component over ``edges``
    (group, id_a, id_b), as ``label``; a vertex without edges is its own."""
    found = components.connected_components(edges.select(
        F.struct(F.col(group).alias("g"), F.col("id_a").alias("id")).alias("src"),
        F.struct(F.col(group).alias("g"), F.col("id_b").alias("id")).alias("dst")))
    found = found.select(F.col("v.g").alias(group), F.col("v.id").alias(vid), F.col("component.id").alias("__c"))
    return (vertices.select(group, vid).join(found, [group, vid], "left")
            .select(group, vid, F.coalesce("__c", vid).alias("label")))


def clustered_shapes(items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Shapes of ``items`` per table with their ``cluster``: shapes whose name sets have Jaccard
    similarity at least ``threshold`` are linked, and a cluster is a connected group of linked
    shapes, named by its smallest shape."""
    # Shapes are read by the candidate search, the propagation and the
    # summaries: staged once, the items are parsed once.
    shapes = staging.stage(item_shapes(items), "shapes", ["table_id"])
    pairs = minhash.similar_pairs(shapes, "table_id", "shape", "names", threshold,
                                  SHAPE_BANDS, SHAPE_ROWS)
    labels = connected_labels(shapes, pairs, "table_id", "shape")
    return shapes.join(labels, ["table_id", "shape"]).withColumnRenamed("label", "cluster")


def item_shape_clusters(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Each table's item shapes clustered into entity types (see ``clustered_shapes``). One row
    per (table, shape) with its items, its cluster, and the cluster's items, shapes and the names
    all its shapes share."""
    s = clustered_shapes(scan.valid_snapshot_items(spark, root, canon=False), threshold)
    per_cluster = s.groupBy("table_id", "cluster").agg(
        F.sum("n_items").alias("cluster_items"), F.count(F.lit(1)).alias("cluster_shapes"))
    common = (s.select("table_id", "cluster", F.explode("names").alias("name"))
              .groupBy("table_id", "cluster", "name").agg(F.count(F.lit(1)).alias("k"))
              .join(per_cluster, ["table_id", "cluster"])
              .where(F.col("k") == F.col("cluster_shapes"))
              .groupBy("table_id", "cluster")
              .agg(F.array_join(F.array_sort(F.collect_list("name")), ",").alias("common_names")))
    return (s.join(per_cluster, ["table_id", "cluster"])
            .join(common, ["table_id", "cluster"], "left")
            .select("table_id", "shape", "n_items", "cluster", "cluster_items", "cluster_shapes",
                    F.coalesce("common_names", F.lit("")).alias("common_names")))
