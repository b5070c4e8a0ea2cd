"""Top-k rows per group without sorting a whole group in one task.

A group is first split into hash buckets of another column; the top k of
each bucket are kept (a window over one bucket), and the final ranking
runs over at most k x buckets candidates per group. The result is exactly
the top k of the group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    bucket_col: str,
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them
    1..k in ``rank_col``. ``order`` must be a total order within a group."""
    bucket = F.pmod(F.xxhash64(F.col(bucket_col)), F.lit(buckets))
    pre = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_rn", F.row_number().over(pre)).where(F.col("_rn") <= k).drop("_rn")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
