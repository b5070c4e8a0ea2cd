"""Declared schemas and readers for the landed input tables.

Each input is a Parquet dataset named after its table inside one data
directory (``<data_dir>/<table>.parquet``). Schemas are declared rather than
inferred so that a drifting file fails loudly instead of changing types, and
so that Catalyst can prune columns and push filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "adserver_daily": _schema(
        ("advertiser", S), ("report_id", L), ("file_id", L), ("landed_at", TS), ("site", S),
        ("package", S), ("placement", S), ("date", DT), ("impressions", L), ("clicks", L),
        ("video_completions", L),
    ),
    "verification_daily": _schema(
        ("advertiser", S), ("file_id", L), ("landed_at", TS), ("campaign", S),
        ("media_property", S), ("placement", S), ("date", S), ("billable_impressions", L),
    ),
    "media_plan": _schema(
        ("advertiser", S), ("source_file", S), ("sheet", S), ("plan_row", I), ("name", S),
        ("placement_number", S), ("supplier", S), ("cost_method", S), ("rate", D),
        ("total_planned_cost", D), ("flight_start", S), ("flight_end", S),
        ("campaign_start", DT), ("campaign_end", DT), ("month_planned_cost", S),
    ),
    "plan_versions": _schema(
        ("advertiser", S), ("source_file", S), ("version", I), ("saved_at", TS), ("line_id", L), ("sheet", S),
        ("plan_row", I), ("name", S), ("placement_number", S), ("supplier", S), ("cost_method", S), ("rate", D),
        ("total_planned_cost", D), ("flight_start", S), ("flight_end", S), ("campaign_start", DT),
        ("campaign_end", DT), ("month_planned_cost", S),
    ),
    "search_a_daily": _schema(
        ("advertiser", S), ("day", DT), ("account", S), ("campaign", S), ("impressions", L),
        ("clicks", L), ("cost", D),
    ),
    "search_b_daily": _schema(
        ("advertiser", S), ("day", DT), ("campaign", S), ("impr", L), ("clicks", L), ("spend", D),
    ),
    "campaign_tactics": _schema(("advertiser", S), ("campaign", S), ("tactic", S)),
    "report_exports": _schema(
        ("export_id", L), ("advertiser", S), ("file_name", S), ("generated_at", TS), ("content", S),
    ),
    "report_dated_exports": _schema(
        ("export_id", L), ("advertiser", S), ("file_name", S), ("generated_at", TS), ("content", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files, in landing order.

    A table is normally a folder that new files land in; a table stored as a
    single file is matched through a one-file pattern so it streams the same
    way.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", data_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parq[u]et")
