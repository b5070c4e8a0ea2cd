"""Distinct counts for any range of dates, from stored summaries.

A summary is a sketch of the values seen in a block of 1, 2, 4, ... days. Any range
of dates is made of a few such blocks, two of each size at most, so its distinct
count comes from merging a few sketches and never reads the rows again. Sketches
of new rows can be appended: all sketches of a block are merged when they are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 15  # 2^15 registers: one estimate in a thousand is off by 1.5 %
SIZES = 10  # blocks of 1 to 512 days


def summaries(rows: DataFrame, by: str, value: str, date: str = "date") -> DataFrame:
    """``by``, ``size`` (the power of two of days), ``block`` (its number since
    1970) and ``sketch`` of all values. Days are summarised first and merged into
    longer blocks size by size. Rows without a date or value don't count."""
    known = rows.where(F.col(date).isNotNull() & F.col(value).isNotNull())
    level = known.groupBy(by, F.unix_date(date).alias("block")).agg(F.hll_sketch_agg(value, F.lit(LOG_SIZE)).alias("sketch"))
    blocks = F.explode(F.array(*[
        F.struct(F.lit(size).alias("size"), F.floor(F.col("day") / 2**size).cast("int").alias("block")) for size in range(SIZES)]))
    return level.withColumnRenamed("block", "day").select(by, "sketch", blocks.alias("b")).groupBy(
        by, "b.size", "b.block").agg(F.hll_union_agg("sketch").alias("sketch"))


def _blocks_of(first: Column, last: Column) -> Column:
    """The blocks that make up the days from ``first`` to ``last``.

    Seen in blocks of one size, a range that starts at an odd number or ends
    after one needs that block, as no larger one fits there. The rest is a range
    of whole blocks of the next size. Of the largest size, all blocks are taken.
    """
    def of_size(size: int) -> Column:
        start, end = F.ceil(first / 2**size), F.floor((last + 1) / 2**size)
        if size == SIZES - 1:
            blocks = F.when(start < end, F.sequence(start, end - 1))
        else:
            odd_start, odd_end = F.when(F.pmod(start, F.lit(2)) == 1, start), F.when(F.pmod(end, F.lit(2)) == 1, end - 1)
            blocks = F.when(start < end, F.array_compact(F.array(odd_start, odd_end)))
        none = F.array().cast("array<bigint>")
        return F.transform(F.coalesce(blocks, none), lambda b: F.struct(F.lit(size).alias("size"), b.cast("int").alias("block")))

    return F.concat(*[of_size(size) for size in range(SIZES)])


def reach(windows: DataFrame, stored_summaries: DataFrame, by: str, first: str, last: str, name: str) -> DataFrame:
    """``windows`` with the estimated number ``name`` of distinct values of their
    ``by`` from ``first`` to ``last``, both included; 0 if the range is empty."""
    keys = [by, first, last]
    wanted = windows.select(*keys).distinct().withColumn(
        "b", F.explode_outer(_blocks_of(F.unix_date(first), F.unix_date(last)))).select(*keys, "b.*")
    found = wanted.join(stored_summaries, [by, "size", "block"], "left").groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    return found.select(*keys, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias(name))
