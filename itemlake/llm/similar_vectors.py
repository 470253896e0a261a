"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. After a
rotation the coordinates are split into blocks; at least one block has no more than its
share of that distance. So each block is joined by range under its share: vectors are
dealt to slabs along the block's first axis, as wide as the range, and meet those of their
own and the next slab. The union over the blocks holds every pair sought; a pair found in
several blocks counts in the first. Only counts and a spanning set of links leave a task,
never all pairs. The rotation puts the strongest axes of the data first in the blocks, so
slabs separate most where the data have structure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import components
from itemlake.llm import vectors
from itemlake.sources import staging

COSINE = 0.93
BLOCKS = 4
# The rotation is fitted on at most about so many vectors; it only affects speed.
SAMPLE = 5_000
# Rows of a slab that one task compares with as many others.
TILE = 1024
# Room for rounding in squared distances.
SLACK = 1e-6


def rotation(sample: np.ndarray, blocks: int) -> np.ndarray:
    """Principal axes as columns, dealt to the blocks in turn from the strongest on."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    return np.concatenate([axes[:, ::-1][:, b::blocks] for b in range(blocks)], axis=1)


def bounds(dimensions: int, blocks: int) -> np.ndarray:
    """Where the blocks of ``rotation`` begin and end."""
    return np.cumsum([0] + [len(range(b, dimensions, blocks)) for b in range(blocks)])


def _near(x: np.ndarray, y: np.ndarray, most: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are within a squared distance."""
    return (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T) <= most


def _pairs(block: int, home: np.ndarray, part: np.ndarray, rows: np.ndarray, cosine: float, blocks: int,
           crossed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers i < j of the pairs of a tile that this block is the first to find."""
    at = bounds(rows.shape[1], blocks)
    share = (2 - 2 * cosine + SLACK) / blocks
    own = rows[:, at[block]:at[block + 1]]
    # A first pass in single precision, with room for its rounding.
    left, right = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    rough = _near(own[left].astype(np.float32), own[right].astype(np.float32), share + 1e-4)
    left, right = left[rough.any(axis=1)], right[rough.any(axis=0)]
    found = (rows[left] @ rows[right].T >= cosine) & _near(own[left], own[right], share)
    for b in range(block):
        found &= ~_near(rows[left, at[b]:at[b + 1]], rows[right, at[b]:at[b + 1]], share)
    found &= home[left][:, None] | home[right][None, :]
    if not crossed:
        found &= left[:, None] < right[None, :]
    i, j = np.nonzero(found)
    return left[i], right[j]


def smallest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row number that each of ``n`` rows reaches over the links i - j."""
    reached = np.arange(n)
    while True:
        low = np.minimum(reached[i], reached[j])
        new = reached.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == reached).all():
            return reached
        reached = new


def _joined(cosine: float, blocks: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, weight = table.column("id").to_numpy(), table.column("copies").to_numpy()
        block, tile = table.column("block")[0].as_py(), table.column("tile")[0].as_py()
        i, j = _pairs(block, table.column("home").to_numpy(zero_copy_only=False), table.column("part").to_numpy(),
                      vectors.matrix(table.column("turned")), cosine, blocks, tile["a"] != tile["b"])
        links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        some = np.flatnonzero(links)
        first = smallest_reached(len(ids), i, j)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "near": ids[first[some]]})

    return run


def similar(rows: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", column: str = "embedding",
            within: str = "label", blocks: int = BLOCKS) -> DataFrame:
    """Links vectors with equal, non-null ``within`` and a cosine of at least ``cosine`` (over
    0). Returns per row ``id_col``, n_links (other vectors linked directly), component_id (the
    smallest id reached over links) and kept (whether that is its own).

    Vectors that are null, zero, or hold null or non-finite components link with nothing, nor
    do vectors of different length. Ids should be distinct: a row that repeats an id counts
    as one more vector, and both rows have what was found for the id. Null ids link with
    nothing."""
    able = rows.where(F.col(id_col).isNotNull() & F.col(within).isNotNull() & vectors.usable(F.col(column)))
    group = [F.col(within).alias("label"), F.col(column).cast("array<double>").alias("vector")]
    able = able.select(F.col(id_col).cast("long").alias("id"), *group)
    # Equal vectors are one vector with a number of copies from here on.
    digest = F.xxhash64("vector")
    able = staging.stage(able.withColumn("digest", digest), "vectors")
    classes = staging.stage(able.groupBy("label", "digest", "vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    members = able.join(classes.select("label", "digest", F.col("vector").alias("same"), "first", "copies"), ["label", "digest"])
    members = staging.stage(members.where(F.col("vector") == F.col("same")).select("id", "first", "copies"), "members")
    found = []
    for row in classes.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("total")).collect():
        found.append(_links(classes.where(F.size("vector") == row["n"]), row["total"], cosine, blocks))
    links = None
    for part in found:
        links = part if links is None else links.unionByName(part)
    out = rows.select(F.col(id_col))
    if links is None:
        return out.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"),
                          F.lit(True).alias("kept"))
    links = staging.stage(links, "links")
    # An id that repeats can lead several classes, hence distinct edges by id.
    edges = (links.select(F.col("id").alias("src"), F.col("near").alias("dst"))
             .unionByName(members.select(F.col("id").alias("src"), F.col("first").alias("dst")))).where("src != dst")
    reached = components.connected_components(edges).select(F.col("v").alias("id"), "component")
    per_class = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counts = (members.join(per_class, "first", "left").groupBy("id")
              .agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    out = (out.join(counts.withColumnRenamed("id", id_col), id_col, "left")
           .join(reached.withColumnRenamed("id", id_col), id_col, "left"))
    component = F.coalesce("component", id_col)
    return out.select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept"))


def _links(classes: DataFrame, total: int, cosine: float, blocks: int) -> DataFrame:
    """(id, links, near) of the classes of vectors of one length: links found in one tile."""
    sample = vectors.sample(classes, "first", "vector", total, SAMPLE)
    dimensions = classes.select(F.size("vector")).first()[0]
    blocks = min(blocks, dimensions)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else np.eye(dimensions)
    turn, at = rotation(sample, blocks), bounds(dimensions, blocks)
    width = ((2 - 2 * cosine + SLACK) / blocks) ** 0.5

    def turned(batches):
        for batch in batches:
            x = vectors.matrix(batch.column("vector"))
            # Scaled first: the squares of very large or small components would leave the range.
            x = x / np.abs(x).max(axis=1, keepdims=True) if len(x) else x.reshape(0, dimensions)
            x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ turn
            slabs = np.floor(x[:, at[:-1]] / width).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("first", "label", "copies")),
                                              vectors.lists(x), vectors.lists(slabs)],
                                             names=["id", "label", "copies", "turned", "slabs"])

    schema = (classes.select(F.col("first").alias("id"), "label", "copies", F.col("vector").alias("turned"))
              .withColumn("slabs", F.array(F.lit(0).cast("long"))).schema)
    rows = staging.stage(classes.mapInArrow(turned, schema), "turned")
    placed = (rows.select("*", F.posexplode("slabs").alias("block", "slab")).drop("slabs")
              .withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("slab", F.col("slab") + F.when(F.col("home"), 0).otherwise(1)))
    group = ["label", "block", "slab"]
    return (vectors.tiles(placed, group, TILE).groupBy(*group, "tile")
            .applyInArrow(_joined(cosine, blocks), "id long, links long, near long"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of equal label: vec_id, n_links, component_id, kept."""
    return similar(spark.read.parquet(f"{root}/embeddings.parquet"))
