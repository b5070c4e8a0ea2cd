"""Small data folders from rows that a test makes up."""

import tempfile

from mediaspend.sources.tables import SCHEMAS, table_path


def data_folder(spark, **tables: list[dict]) -> str:
    """A data folder with these rows; columns that a row leaves out are null,
    and so are tables without rows empty."""
    folder = tempfile.mkdtemp(prefix="made-up-")
    for table, schema in SCHEMAS.items():
        rows = [tuple({"advertiser": "A", **row}.get(c) for c in schema.fieldNames()) for row in tables.get(table, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(folder, table))
    return folder
