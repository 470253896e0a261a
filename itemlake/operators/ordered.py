"""Per-key ordered computations that a hot key cannot overload.

A window partitioned by item key sends all rows of one key to one task; a
key that changes far more often than the others would then be sorted by a
single task. These helpers split each key's rows into chunks of its ordering
value, compute within (key, chunk) windows, and carry values across chunk
borders through a per-(key, chunk) summary, which holds at most ``CHUNKS``
rows per key. Keys are compared as a struct, so NULL members are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunks of the ordering range; a hot key is split over up to this many tasks.
CHUNKS = 1024


def _chunked(df: DataFrame, key: list[str], order: Column, chunks: int) -> DataFrame:
    """Adds ``__k`` (the key as a struct), ``__o`` (the ordering value, a
    long) and ``__c`` (its chunk). Chunk borders are approximate quantiles of
    the ordering values, so chunks hold similar numbers of rows and a key
    holding a large share of the rows spans a like share of the chunks,
    however narrow its range of values. Chunks grow with the ordering value,
    and equal values share a chunk."""
    from pyspark.ml.feature import Bucketizer
    d = (df.withColumn("__k", F.struct(*key)).withColumn("__o", order.cast("long"))
         .withColumn("__od", F.col("__o").cast("double")))
    probs = [i / chunks for i in range(1, chunks)]
    bounds = sorted(set(d.approxQuantile("__od", probs, 1.0 / (4 * chunks)))) if chunks > 1 else []
    splits = [float("-inf")] + (bounds or [0.0]) + [float("inf")]
    out = Bucketizer(splits=splits, inputCol="__od", outputCol="__cd", handleInvalid="keep").transform(d)
    return out.withColumn("__c", F.col("__cd").cast("long")).drop("__od", "__cd")


def with_next(df: DataFrame, key: list[str], order: Column, cols: list[str],
              chunks: int = CHUNKS, ties: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Adds ``next_<col>`` for each of ``cols`` and ``next_order``: the values
    of the key's next row by ``order``, then by ``ties`` (together distinct
    within a key), NULL for the key's last row."""
    d = _chunked(df, key, order, chunks)
    w = Window.partitionBy("__k", "__c").orderBy("__o", *ties)
    inner = d.select("*", F.lead("__o").over(w).alias("next_order"),
                     *[F.lead(c).over(w).alias(f"next_{c}") for c in cols])
    firsts = (d.groupBy("__k", "__c")
              .agg(F.min_by(F.struct(F.col("__o").alias("o"), *cols), F.struct("__o", *ties)).alias("f")))
    w2 = Window.partitionBy("__k").orderBy("__c")
    after = firsts.select("__k", "__c", F.lead("f").over(w2).alias("__after"))
    j = inner.join(after, ["__k", "__c"], "left")
    last = F.col("next_order").isNull()
    out = j.select(*[F.col(c) for c in df.columns],
                   F.when(last, F.col("__after.o")).otherwise(F.col("next_order")).alias("next_order"),
                   *[F.when(last, F.col(f"__after.{c}")).otherwise(F.col(f"next_{c}")).alias(f"next_{c}")
                     for c in cols])
    return out


def with_max_before(df: DataFrame, key: list[str], order: Column, value: str, out: str,
                    chunks: int = CHUNKS) -> DataFrame:
    """Adds ``out``: the largest ``value`` among the key's rows whose
    ``order`` is strictly smaller than this row's; NULL when there is none."""
    d = _chunked(df, key, order, chunks)
    w = Window.partitionBy("__k", "__c").orderBy("__o").rangeBetween(Window.unboundedPreceding, -1)
    inner = d.withColumn("__in", F.max(value).over(w))
    summary = d.groupBy("__k", "__c").agg(F.max(value).alias("__m"))
    w2 = Window.partitionBy("__k").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("__k", "__c", F.max("__m").over(w2).alias("__carry"))
    j = inner.join(carry, ["__k", "__c"], "left")
    return j.select(*[F.col(c) for c in df.columns],
                    F.greatest("__in", "__carry").alias(out))
