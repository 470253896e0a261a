"""Top-k rows per group without sending a hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets each group is split into for the first ranking pass.
SPLIT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    buckets: int = SPLIT_BUCKETS, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total
    order), numbered from 1 in ``rank_col``.

    Ranks twice: first within (group, hash bucket of the row), keeping at most
    ``k`` rows per bucket, then within the group over those survivors. A group
    of any size is thus sorted by many tasks, and the second pass sees at
    most ``buckets * k`` rows per group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn("__bucket", bucket)
            .withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
            .drop("__r", "__bucket")
            .withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .where(F.col(rank_col) <= k))
