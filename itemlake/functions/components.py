"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.sources import staging


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every vertex of ``edges`` (``src``, ``dst``, of one
    orderable type, structs included) as ``(v, component)``, the component named
    by its smallest vertex.

    Each vertex points at a parent, first at itself. A round offers every
    vertex and its parent the smallest grandparent among its neighbours and
    shortens the pointers (the FastSV scheme), so the number of rounds grows
    with the logarithm of the longest path. Every round is written to the
    checkpoint folder. A vertex with very many edges is only ever the key of
    partially aggregated minima and of joins with one row per vertex."""
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = staging.stage(edges.select(F.col("src").alias("v"), F.col("dst").alias("near"))
                         .unionByName(edges.select(F.col("dst").alias("v"), F.col("src").alias("near")))
                         .distinct(), "edges")
    # The first offer needs no join: the smallest neighbour.
    parents = staging.stage(both.groupBy("v").agg(F.least("v", F.min("near")).alias("p")), "parents")
    while True:
        of_parent = parents.select(F.col("v").alias("p"), F.col("p").alias("g"))
        known = parents.join(of_parent, "p")
        offers = (both.join(known.select(F.col("v").alias("near"), "g"), "near")
                  .groupBy("v").agg(F.min("g").alias("offer")))
        offered = known.join(offers, "v")
        # A parent takes what any of its children was offered.
        moves = (offered.select("v", F.least("g", "offer").alias("to"))
                 .unionByName(offered.select(F.col("p").alias("v"), F.col("offer").alias("to")))
                 .groupBy("v").agg(F.min("to").alias("to")))
        parents = staging.stage(
            parents.join(moves, "v").select("v", F.least("p", "to").alias("p"),
                                            (F.col("to") < F.col("p")).alias("moved")), "parents")
        if parents.where("moved").isEmpty():
            return parents.select("v", F.col("p").alias("component"))
        parents = parents.select("v", "p")
