"""Raw report files loaded as they land, each exactly once.

Spark's file source keeps track of the files read and its Parquet sink of the
rows written, so a load may stop anywhere and go on with more files. Every file
is read once: its rows are written together with its footer's verdict, and files
that fail the check stay in the table under their status, out of all results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.session import run_dir
from mediaspend.sources.reports import LINE_COLUMNS, checked_rows, current_rows
from mediaspend.sources.tables import read_table_stream

# One file per folder, named as Spark lays out partitions: advertiser=A/export_id=7/generated_at=2017-01-09 04:00:00
FOLDER_SCHEMA = "value string, advertiser string, export_id long, generated_at string"


def _exports(files: DataFrame) -> DataFrame:
    return files.select("export_id", "advertiser", F.col("generated_at").cast("timestamp_ntz"), F.col("value").alias("content"))


def files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All report files of a folder, whole, one per row."""
    return _exports(spark.read.schema(FOLDER_SCHEMA).text(folder, wholetext=True))


def files_landing_in_folder(spark: SparkSession, folder: str, files_at_once: int = 1000) -> DataFrame:
    """The same files as a stream, in the order in which they land."""
    reader = spark.readStream.schema(FOLDER_SCHEMA).option("maxFilesPerTrigger", files_at_once)
    return _exports(reader.text(folder, wholetext=True))


def load(exports: DataFrame, state_dir: str) -> DataFrame:
    """Check and parse all files that landed since the last load with the same
    ``state_dir``, and return the whole loaded table (see ``checked_rows``)."""
    rows = checked_rows(exports)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{state_dir}/progress")
    writer.trigger(availableNow=True).start(f"{state_dir}/rows").awaitTermination()
    return exports.sparkSession.read.schema(rows.schema).parquet(f"{state_dir}/rows")


def current_reports(exports: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Delivery by the newest report files, read in one go or, for a stream, as
    far as they have landed. Both give the same rows for the same files."""
    if exports.isStreaming:
        return current_rows(load(exports, state_dir or run_dir(exports.sparkSession, "report_files")))
    return current_rows(checked_rows(exports))


def report_export_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The parsed delivery rows of every report file that passes its footer
    check, loaded as the files' table grows; returns all rows loaded so far."""
    loaded = load(read_table_stream(spark, data_dir, "report_exports"), state_dir or run_dir(spark, "report_export_ingest"))
    return loaded.where("status = 'ok' AND line_no IS NOT NULL").select(
        "export_id", "advertiser", *LINE_COLUMNS, "range_start", "range_end")
