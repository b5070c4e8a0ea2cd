"""Digests that stand for whole rows where only equality counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def digest(df: DataFrame, *columns: str) -> Column:
    """16 bytes for each row of ``df``, the same for rows equal in all
    ``columns`` (by default, every column of ``df``), nulls being equal.

    Feeds carry long names in every row; grouping on the digest instead moves a
    fraction of the bytes.
    """
    parts = []
    for name in columns or df.columns:
        value = F.col(name) + F.lit(0.0) if df.schema[name].dataType.typeName() == "double" else F.col(name)  # -0.0 equals 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.md5(F.concat(*parts)))
