"""End-to-end queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as ``<table>.parquet``.
Reference SQL for a query, where its result can be stated in SQL, sits
beside this package as ``sql/<query>.sql`` and runs on DuckDB over the same
tables registered as views under their names.
"""

from importlib import resources

# Maintained tables that end up equal to another query's result.
SAME_RESULT = {"spend_incremental_refresh": "spend_base", "spend_stream_refresh": "spend_base"}


def reference_sql(name: str) -> str:
    """The reference SQL text of a query."""
    return resources.files("mediaspend.plans").joinpath("sql", f"{SAME_RESULT.get(name, name)}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("mediaspend.plans").joinpath("sql")
    return sorted([*SAME_RESULT, *(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))])
