"""Dealing rows to shards of equal size by a consistent-hash ring with bounded loads.

Every shard has many points on a ring of hashes, and a row belongs to the next point
clockwise from the hash of its id. A shard takes no more rows than its share; those that
find it full go on clockwise to the next shard with room. So no shard is larger than another
by more than a row, and when rows come or a shard is added most rows stay where they were.

Rows are counted per arc between two points. Which shards an arc's rows go to follows from
these counts alone, whose number depends on the shards and not on the data."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
# Points of each shard: more make its natural share more even and the arcs smaller.
POINTS = 1024


class Piece(NamedTuple):
    """Rows of an arc that go to one shard: those with ranks from ``first`` to before ``end``,
    whose places in the shard start at ``slot``."""
    arc: int
    first: int
    end: int
    shard: int
    slot: int


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """The points of the ring in order, as signed 64-bit hashes, and the shard of each."""
    names = [f"{shard}/{k}" for shard in range(shards) for k in range(points)]
    at = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "big", signed=True) for n in names], np.int64)
    order = np.argsort(at, kind="stable")
    return at[order], order // points


def deal(counts: dict[int, int], owners: np.ndarray, shards: int) -> list[Piece]:
    """Which shards the rows of each arc go to. ``counts`` has the rows of each arc that has any,
    ``owners`` the shard at the end of each arc. At most twice as many pieces as arcs."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots, pieces, left = [0] * shards, [], {}

    def take(arc: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard])
        if n:
            pieces.append(Piece(arc, first, first + n, shard, slots[shard]))
            room[shard] -= n
            slots[shard] += n
        return n

    # Rows stay with their own shard as far as it has room, before any go on.
    for arc, n in sorted(counts.items()):
        taken = take(arc, 0, n, owners[arc])
        if taken < n:
            left[arc] = taken
    # Points of full shards are skipped for good: each leads to a later one that had room.
    following = list(range(1, len(owners))) + [0]
    for arc, first in left.items():
        at, passed = following[arc], []
        while first < counts[arc]:
            while not room[owners[at]]:
                passed.append(at)
                at = following[at]
            first += take(arc, first, counts[arc] - first, owners[at])
        for point in passed:
            following[point] = at
    return pieces


def place(rows: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", points: int = POINTS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0) to ``rows``.

    Numbers of rows differ by at most one between shards. The id decides a row's place on the ring;
    rows without an id are spread by all their columns. Rows that repeat an id lie side by side, in the
    order of their other columns. Columns ``shard`` and ``slot`` of ``rows`` are replaced. An empty
    table gives an empty result."""
    rows = rows.select(*(c for c in rows.columns if c.lower() not in ("shard", "slot")))
    at, owners = ring(shards, points)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, position.to_numpy()) % len(at))

    whole = F.xxhash64(*rows.columns)
    placed = (rows.withColumn("__at", F.when(F.col(id_col).isNull(), whole).otherwise(F.xxhash64(id_col)))
              .withColumn("__arc", arc_of("__at")))
    counts = dict(map(tuple, placed.groupBy("__arc").count().collect()))
    pieces = rows.sparkSession.createDataFrame(
        [(int(p.arc), p.first, p.end, int(p.shard), p.slot) for p in deal(counts, owners, shards)],
        "__arc int, __first long, __end long, shard int, __slot long")
    rank = F.row_number().over(Window.partitionBy("__arc").orderBy("__at", whole)) - 1
    inside = (F.col("__rank") >= F.col("__first")) & (F.col("__rank") < F.col("__end"))
    return (placed.withColumn("__rank", rank).join(F.broadcast(pieces), "__arc").where(inside)
            .select(*rows.columns, "shard", (F.col("__slot") + F.col("__rank") - F.col("__first")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there, with the bytes it takes (its text and
    8 for its length) and a checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return place(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                              F.lit(None).cast("int").alias("grown_shard"))
