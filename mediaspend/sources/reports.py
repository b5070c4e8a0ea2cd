"""Raw ad-server report files: find the data block and parse it.

A report file is a title, ``key,value`` metadata lines, a blank line, the
marker line ``Report Fields``, a header line, data lines and, usually, a
``Grand Total:`` footer. Each file arrives as one row holding its whole
text, so a file is parsed inside its own row with array functions: no
shuffle is needed and files are spread over tasks like any other rows.

Columns bind by header name, so files with or without a ``Date`` column
parse alike; fields follow CSV quoting (a quoted field may hold commas and
doubled quotes).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "Report Fields"
FOOTER_PREFIX = "Grand Total:"
RANGE_PREFIX = "Date Range,"
# A comma separates fields only when an even number of quote characters
# follows it on the line, i.e. when it is not inside a quoted field.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Report header names and the snake-case columns they bind to.
HEADER_COLUMNS = {
    "Site (DCM)": "site",
    "Package/Roadblock": "package",
    "Placement": "placement",
    "Date": "date",
    "Impressions": "impressions",
    "Clicks": "clicks",
}
LINE_COLUMNS = ("line_no", *HEADER_COLUMNS.values())


def csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of its fields.

    Quoted fields lose their quotes and doubled quotes become one; an empty
    unquoted field is null.
    """
    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(f)

    return F.transform(F.split(line, FIELD_SEPARATOR, -1), unquote)


def with_report_blocks(exports: DataFrame) -> DataFrame:
    """Add per-file columns locating the data block.

    ``_data``: the data lines (blank lines skipped), ``_header``: header
    fields, ``_footer``: the footer line or null, ``range_start`` and
    ``range_end`` from the ``Date Range`` metadata line (MM/DD/YY, 20YY).
    """
    lines = F.split(F.regexp_replace("content", "\r", ""), "\n")
    df = exports.withColumn("_lines", lines)
    marker = F.array_position(F.col("_lines"), MARKER).cast("int")
    df = df.withColumn("_header_at", F.when(marker > 0, marker + 1))
    after_header = F.slice("_lines", F.coalesce(F.col("_header_at"), F.lit(0)) + 1, F.size("_lines") + 1)
    footer_rel = F.array_position(F.transform(after_header, lambda l: l.startswith(FOOTER_PREFIX)), True).cast("int")
    df = df.withColumn("_footer_at", F.when(F.col("_header_at").isNotNull() & (footer_rel > 0),
                                            F.col("_header_at") + footer_rel))
    end = F.coalesce(F.col("_footer_at"), F.size("_lines") + 1)
    length = F.greatest(end - F.col("_header_at") - 1, F.lit(0))
    body = F.when(
        F.col("_header_at").isNotNull() & (F.col("_header_at") <= F.size("_lines")),
        F.slice("_lines", F.col("_header_at") + 1, length),
    ).otherwise(F.array().cast("array<string>"))
    range_line = F.try_element_at(F.filter("_lines", lambda l: l.startswith(RANGE_PREFIX)), F.lit(1))
    range_re = r"^Date Range,([0-9]{2}/[0-9]{2}/[0-9]{2}) - ([0-9]{2}/[0-9]{2}/[0-9]{2})"
    return df.select(
        *exports.columns,
        F.filter(body, lambda l: l != "").alias("_data"),
        F.when(F.col("_header_at").isNotNull(), csv_fields(F.try_element_at("_lines", F.col("_header_at")))).alias("_header"),
        F.when(F.col("_footer_at").isNotNull(), F.try_element_at("_lines", F.col("_footer_at"))).alias("_footer"),
        F.try_to_date(F.nullif(F.regexp_extract(range_line, range_re, 1), F.lit("")), "MM/dd/yy").alias("range_start"),
        F.try_to_date(F.nullif(F.regexp_extract(range_line, range_re, 2), F.lit("")), "MM/dd/yy").alias("range_end"),
    )


def _field(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, name).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, F.greatest(pos, F.lit(1))))


def _data_lines(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row per data line with its fields, and ``kept`` columns of its file.
    A file without data lines has one row, whose ``line_no`` is null."""
    # The outer form keeps the optimizer from pushing an inferred "has data
    # lines" filter below the block expressions, which would inline them.
    exploded = blocks.select(
        *kept, "_header", F.posexplode_outer("_data").alias("_pos", "_line")
    ).withColumn("_fields", csv_fields(F.col("_line")))
    h, f = F.col("_header"), F.col("_fields")
    return exploded.select(
        *kept, (F.col("_pos") + 1).cast("int").alias("line_no"),
        _field(f, h, "Site (DCM)").alias("site"),
        _field(f, h, "Package/Roadblock").alias("package"),
        _field(f, h, "Placement").alias("placement"),
        F.try_to_date(_field(f, h, "Date"), "yyyy-MM-dd").alias("date"),
        _field(f, h, "Impressions").try_cast("long").alias("impressions"),
        _field(f, h, "Clicks").try_cast("long").alias("clicks"),
    )


def parse_report_rows(exports: DataFrame) -> DataFrame:
    """One row per data line of every report file.

    Columns: export_id, advertiser, line_no (1-based among the file's data
    lines), site, package, placement, date, impressions, clicks,
    range_start, range_end. Text fields are kept as written.
    """
    rows = _data_lines(with_report_blocks(exports), "export_id", "advertiser", "range_start", "range_end")
    order = ["export_id", "advertiser", *LINE_COLUMNS, "range_start", "range_end"]
    return rows.where(F.col("line_no").isNotNull()).select(*order)


def checked_rows(exports: DataFrame) -> DataFrame:
    """The data lines of every report file with the file's ``generated_at``,
    date range and footer ``status``, so that one pass over the files tells both
    their rows and whether they count. A file without lines has one row."""
    checked = _with_status(with_report_blocks(exports))
    return _data_lines(checked, "export_id", "advertiser", "generated_at", "range_start", "range_end", "status")


def _with_status(blocks: DataFrame) -> DataFrame:
    """Add each file's sums, its footer's figures and ``status``: 'missing_footer'
    without a footer, 'ok' when both sums equal the footer's last two fields,
    else 'mismatch'. Computed inside each file's row, without a shuffle."""
    def total(name: str) -> Column:
        values = F.transform(
            "_data", lambda l: _field(csv_fields(l), F.col("_header"), name).try_cast("long")
        )
        return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("long")))

    footer = F.split("_footer", ",")
    out = blocks.select(
        "*",
        F.size("_data").cast("long").alias("data_rows"),
        total("Impressions").alias("sum_impressions"),
        total("Clicks").alias("sum_clicks"),
        F.try_element_at(footer, F.lit(-2)).try_cast("long").alias("footer_impressions"),
        F.try_element_at(footer, F.lit(-1)).try_cast("long").alias("footer_clicks"),
    )
    ok = (F.col("sum_impressions") == F.col("footer_impressions")) & (F.col("sum_clicks") == F.col("footer_clicks"))
    return out.withColumn(
        "status",
        F.when(F.col("_footer").isNull(), F.lit("missing_footer"))
        .when(F.coalesce(ok, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("mismatch")),
    )


def footer_check(exports: DataFrame) -> DataFrame:
    """Per file: data row count and sums against the Grand Total footer, and ``status``."""
    return _with_status(with_report_blocks(exports)).select(
        "export_id", "advertiser", "file_name", "data_rows", "sum_impressions", "sum_clicks", "footer_impressions",
        "footer_clicks", "status",
    )


def current_rows(loaded: DataFrame) -> DataFrame:
    """The delivery that ``checked_rows`` of many files add up to, newer exports
    replacing older ones.

    For each advertiser and day, one file supplies all rows: of the files with
    status 'ok' whose date range holds the day, the one generated last (ties to
    the higher ``export_id``). A day for which it has no rows has none.
    """
    good = loaded.where("status = 'ok'")
    files = good.where("range_start <= range_end").groupBy("export_id", "advertiser").agg(
        *[F.min(c).alias(c) for c in ("generated_at", "range_start", "range_end")])
    days = files.select("export_id", "advertiser", "generated_at", F.explode(F.sequence("range_start", "range_end")).alias("date"))
    newest = days.groupBy("advertiser", "date").agg(F.max_by("export_id", F.struct("generated_at", "export_id")).alias("export_id"))
    return good.join(newest, ["export_id", "advertiser", "date"], "left_semi").select("export_id", "line_no", "advertiser", *LINE_COLUMNS[1:])
