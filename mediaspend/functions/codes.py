"""Placement and package codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 6


def code_of(name: str | Column) -> Column:
    """First six characters of a placement, package or plan-line name.

    The text is taken as written: no trimming and no case folding, so a name
    with a leading blank or a lower-case code yields a different code, and a
    name shorter than six characters yields a shorter code. Null stays null.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.substring(col, 1, CODE_LENGTH)
