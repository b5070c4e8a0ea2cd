"""Paid-search workbooks: a sheet for each engine's export and one that maps
campaigns to tactics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mediaspend.sources.files import cell_under, read_workbook_rows, sheet_tables
from mediaspend.sources.tables import SCHEMAS

# Sheets of a search workbook and the tables they fill.
SEARCH_SHEETS = {"AdWords": "search_a_daily", "Bing": "search_b_daily", "all": "campaign_tactics"}


def _letters(header: Column) -> Column:
    """A header by its letters and digits alone: ``Impr.`` is ``impr``."""
    return F.lower(F.regexp_replace(header, "[^A-Za-z0-9]", ""))


def _typed(cell: Column, kind: T.DataType) -> Column:
    """A cell as a column's type; whole numbers may be written as ``12.0``."""
    return (cell.try_cast("decimal(38,6)") if kind == T.LongType() else cell).try_cast(kind)


def read_search_workbooks(spark: SparkSession, path: str, sheets: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The tables held by every workbook under ``path``, by table name.

    Every row counts. Columns bind by header name; empty text is null.
    ``sheets`` maps sheet names to tables where they are not SEARCH_SHEETS.
    """
    tables = {}
    for sheet, table in (sheets or SEARCH_SHEETS).items():
        rows = sheet_tables(read_workbook_rows(spark, path, [sheet]))
        names = F.transform("header", _letters)
        tables[table] = rows.select(*[
            _typed(cell_under(F.array_position(names, f.name.replace("_", ""))), f.dataType).alias(f.name)
            for f in SCHEMAS[table].fields
        ])
    return tables
