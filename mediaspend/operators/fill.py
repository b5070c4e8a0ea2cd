"""Carry the last known value down an ordered sheet, in parallel.

A plain running window (``last(x, ignorenulls)`` over everything before the
row) puts a whole sheet into one task. Sheets are cut into chunks of
consecutive order values instead: each chunk is filled on its own, and the
value entering a chunk comes from a small table holding the last known value
of every chunk, filled by a window over chunks. A very large sheet is then
spread over many tasks, and a small sheet is one chunk.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 50_000


def forward_fill(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    chunk_size: int = DEFAULT_CHUNK,
    tie_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``out_col``: ``value_col`` if not null, else the nearest earlier
    non-null value in ``order_col`` order within ``partition_cols``; null when
    there is none. ``order_col`` must be an integer column; together with
    ``tie_cols`` it is unique within a partition.
    """
    chunk = "_fill_chunk"
    keyed = df.withColumn(chunk, F.floor(F.col(order_col) / F.lit(chunk_size)))
    part = [*partition_cols, chunk]

    within = Window.partitionBy(*part).orderBy(order_col, *tie_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = keyed.withColumn("_fill_local", F.last(value_col, ignorenulls=True).over(within))

    last_per_chunk = keyed.groupBy(*part).agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.struct(order_col, *tie_cols))).alias("_fill_last")
    )
    before = Window.partitionBy(*partition_cols).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_per_chunk.select(*part, F.last("_fill_last", ignorenulls=True).over(before).alias("_fill_carry"))

    joined = local.join(carry, on=[local[c].eqNullSafe(carry[c]) for c in part], how="left")
    return joined.select(
        *[local[c] for c in df.columns],
        F.coalesce(local["_fill_local"], carry["_fill_carry"]).alias(out_col),
    )
