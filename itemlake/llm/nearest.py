"""Nearest neighbours by inner product with an adaptive dimension scan.

With one more coordinate that brings all vectors to the same length, the largest inner
product is the smallest distance. Vectors are dealt to lists around centroids; a query
looks into the lists nearest to it. There, distances are summed over blocks of randomly
rotated coordinates. After each block the partial distance, scaled up to all coordinates,
is tested against the query's bar: the candidate is given up if so large a value would be
very unlikely for one below the bar. What is left is ranked by its exact inner product.

A query's own list is scanned first and sets its bar for the others, so these return
only what improves on it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.llm import vectors
from itemlake.sources import staging

NEAREST = 20
# Centroids are fitted on at most about so many vectors; every vector is in a list.
SAMPLE = 10_000
# Share of the lists that a query looks into. On directions spread evenly over 64
# dimensions, where lists separate least, it finds over 0.9 of the true neighbours.
PROBED = 0.8
# Where coordinates are tested, as shares of all, and how many standard errors a test allows.
STOPS = (0.25, 0.5, 0.75)
ERRORS = 2.5
# Vectors and queries that meet in one task.
TILE, QUERIES = 1024, 4096


class Index:
    """Rotation and centroids of the lists, for vectors not longer than ``longest``."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int) -> None:
        rng = np.random.default_rng(vectors.SEED)
        self.longest = longest
        self.turn = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        x = self.placed(sample)
        self.centres = x[rng.choice(len(x), min(lists, len(x)), replace=False)]
        for _ in range(10):
            own = self.distances(x).argmin(axis=1)
            for k in np.unique(own):
                self.centres[k] = x[own == k].mean(axis=0)

    def placed(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors of equal length; queries are scaled to it, which keeps their ranking."""
        x = x / self.longest
        if query:
            x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))
        return np.column_stack([x, more]) @ self.turn

    def distances(self, x: np.ndarray) -> np.ndarray:
        return (x * x).sum(1)[:, None] + (self.centres ** 2).sum(1)[None, :] - 2 * x @ self.centres.T


def survivors(queries: np.ndarray, rows: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) numbers of the pairs that no test gives up. ``bars`` are squared
    distances, infinite where a query has none yet."""
    size = rows.shape[1]
    stops = [0, *(max(1, int(size * s)) for s in STOPS), size]
    partial = np.zeros((len(queries), len(rows)), np.float32)
    q = r = None
    for first, end in zip(stops, stops[1:]):
        allowed = bars * (1 + ERRORS / end ** 0.5) ** 2 * end / size if end < size else bars + 1e-5
        a, b = queries[:, first:end], rows[:, first:end]
        if q is None:
            partial += (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
            alive = partial <= allowed[:, None]
            # Few pairs left are followed one by one, many as a whole.
            if end == size or np.count_nonzero(alive) < 0.1 * alive.size:
                q, r = np.nonzero(alive)
                partial = partial[q, r]
        else:
            partial = partial + ((a[q] - b[r]) ** 2).sum(axis=1)
            alive = partial <= allowed[q]
            q, r, partial = q[alive], r[alive], partial[alive]
    return q, r


def _scan(index: Index, k: int):
    """The best ``k`` of a list's part for each query, among those above the query's bar."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(rows):
            return empty
        asked, ids = queries.column("query").to_numpy(), rows.column("id").to_numpy()
        q, x = vectors.matrix(queries.column("vector")), vectors.matrix(rows.column("vector"))
        least = queries.column("least").to_numpy(zero_copy_only=False).astype(np.float64)
        length = np.linalg.norm(q, axis=1) * index.longest
        # From inner products to squared distances between vectors of length 1.
        bars = np.where(np.isnan(least), np.inf, 2 - 2 * np.nan_to_num(least) / length)
        placed, rows32 = index.placed(q, True).astype(np.float32), index.placed(x).astype(np.float32)
        out = []
        for at in range(0, len(q), 256):
            own, row = survivors(placed[at:at + 256], rows32, bars[at:at + 256])
            own = own + at
            other = asked[own] != ids[row]
            own, row = own[other], row[other]
            for first in range(0, len(own), 100_000):
                a, b = own[first:first + 100_000], row[first:first + 100_000]
                out.append((a, b, (q[a] * x[b]).sum(axis=1)))
        if not out:
            return empty
        own, row, score = (np.concatenate(c) for c in zip(*out))
        order = np.lexsort((ids[row], -score, own))
        own, row, score = own[order], row[order], score[order]
        begins = np.searchsorted(own, own)
        best = (np.arange(len(own)) - begins < k) & ~(score < least[own])
        return pa.table({"query": asked[own[best]], "id": ids[row[best]], "score": score[best]})

    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id", column: str = "embedding",
            probed: float = PROBED) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: (query_id, rank from 1,
    ``id_col``, score), equal scores by the smaller id. A query's own id is no candidate.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do
    null ids; only vectors of equal length are compared. Rows that repeat an id are ranked
    as one, with its best score; of queries that repeat an id, one is answered."""
    def able(df: DataFrame) -> DataFrame:
        return (df.where(F.col(id_col).isNotNull() & vectors.usable(F.col(column)))
                .select(F.col(id_col).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector")))

    rows = staging.stage(able(rows), "vectors")
    queries = able(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    longest = F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
    found = None
    for kind in rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("total"), longest.alias("longest")).collect():
        same = F.size("vector") == kind["n"]
        part = _search(rows.where(same), queries.where(same), kind["total"], kind["longest"], k, probed)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = rows.select(F.col("id").alias("query"), "id", F.lit(0.0).alias("score")).limit(0)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def _search(rows: DataFrame, queries: DataFrame, total: int, longest: float, k: int, probed: float) -> DataFrame:
    lists = int(np.clip(total ** 0.5 / 4, 16, 1024))
    index = Index(vectors.sample(rows, "id", "vector", total, SAMPLE), longest, lists)
    lists = len(index.centres)
    probes = max(1, round(lists * probed))

    def listed(query: bool, most: int, held: np.ndarray, needed: int):
        """Deals vectors to their ``most`` nearest lists, and to more while those hold fewer than
        ``needed`` ids."""
        def run(batches):
            for batch in batches:
                x = vectors.matrix(batch.column("vector"))
                near = (np.argsort(index.distances(index.placed(x, query)), axis=1, kind="stable")
                        if len(x) else np.zeros((0, lists), np.int64))
                count = np.maximum(most, 1 + (np.cumsum(held[near], axis=1) < needed).sum(axis=1))
                chosen = near[np.arange(lists) < count[:, None]]
                ends = np.concatenate([[0], np.cumsum(np.minimum(count, lists))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(chosen))],
                                                 names=["id", "vector", "lists"])

        return run

    schema = "id long, vector array<double>, lists array<long>"
    dealt = rows.mapInArrow(listed(False, 1, np.zeros(lists), 0), schema).select("id", "vector", F.col("lists")[0].alias("list"))
    sizes = F.broadcast(dealt.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts")))
    dealt = staging.stage(dealt.join(sizes, "list").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")), "lists")
    sizes = F.broadcast(dealt.select("list", "parts").distinct())  # a row for each list, at most 1024
    # A row for each list. Ids with several vectors can count in several lists; so many more are needed.
    held = np.zeros(lists, np.int64)
    for row in dealt.groupBy("list").agg(F.count_distinct("id").alias("ids")).collect():
        held[row["list"]] = row["ids"]
    needed = k + 1 + int(held.sum()) - dealt.agg(F.count_distinct("id")).first()[0]
    asked = staging.stage(queries.mapInArrow(listed(True, probes, held, needed), schema)
                          .select(F.col("id").alias("query"), "vector", F.posexplode("lists").alias("turn", "list")), "queries")
    groups = max(1, -(-asked.where("turn = 0").count() // QUERIES))

    def scan(some: DataFrame) -> DataFrame:
        some = (some.join(sizes, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")))
        every = dealt.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        key = ["list", "part", "group"]
        return (some.select(*key, "query", "vector", "least").groupBy(*key)
                .cogroup(every.select(*key, "id", "vector").groupBy(*key))
                .applyInArrow(_scan(index, k), "query long, id long, score double"))

    first = staging.stage(scan(asked.where("turn = 0").withColumn("least", F.lit(None).cast("double"))), "nearest")
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    bars = (first.dropDuplicates(["query", "id"]).withColumn("place", F.row_number().over(place))
            .where(F.col("place") == k).select("query", F.col("score").alias("least")))
    return first.unionByName(scan(asked.where("turn > 0").join(bars, "query", "left")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one: query_id, rank, vec_id, score."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
