"""A small filter that tells which rows can meet a table of keys, so that a join shuffles few others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter's 64-bit blocks: 2 MB, however many keys there are.
BLOCKS = 1 << 18


def _place(value: Column) -> tuple[Column, Column]:
    """The block of a value and its bit there."""
    h = F.xxhash64(value)
    return F.pmod(h, F.lit(BLOCKS)).cast("int"), F.pmod(F.shiftright(h, 40), F.lit(64)).cast("int")


def may_hold(keys: DataFrame) -> Callable[[Column], Column]:
    """A test of whether a value may be among ``keys`` (one column; values of the same type). It
    never says no to one that is. With very many keys it says yes more often."""
    block, bit = _place(F.col(keys.columns[0]))
    spark = keys.sparkSession
    set_bits = keys.select(block.alias("block"), bit.alias("bit")).select("block", F.expr("shiftleft(1L, bit)").alias("bits"))
    every = set_bits.unionAll(spark.range(BLOCKS).select(F.col("id").cast("int"), F.lit(0).cast("long")))
    blocks = every.groupBy("block").agg(F.bit_or("bits").alias("bits")).agg(F.array_sort(F.collect_list(F.struct("block", "bits"))).alias("all"))
    held = blocks.select(F.col("all.bits")).scalar()

    def test(value: Column) -> Column:
        block, bit = _place(value)
        return F.getbit(F.get(held, block), bit) == 1

    return test
