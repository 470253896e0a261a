"""Vectors in DataFrames and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column."""
    at = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def sample(rows: DataFrame, id_col: str, column: str, total: int, most: int) -> np.ndarray:
    """About ``most`` of ``total`` vectors, chosen by a hash of their id, for the driver to
    fit something on. Rows that repeat an id are chosen together."""
    share = min(1.0, most / max(total, 1))
    chosen = F.xxhash64(F.col(id_col), F.lit(SEED)).cast("double") <= (share - 0.5) * 2.0 ** 64
    return matrix(rows.where(chosen).orderBy(id_col).limit(2 * most).select(column).toArrow().column(0))


def tiles(rows: DataFrame, group: list[str], size: int, id_col: str = "id") -> DataFrame:
    """Deals the rows of each group to parts of about ``size`` and every part to a tile with
    itself and with each other part. Adds ``part`` and ``tile`` (a, b); the rows of a tile
    are the parts a and b, and any two rows of a group meet in one tile exactly, or if they
    share a part, in tile (part, part)."""
    counts = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64(id_col), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("a"), F.greatest("part", other).alias("b")))
    return (rows.join(counts, group).withColumn("part", part)
            .withColumn("tile", F.explode(pairs)).drop("parts"))
