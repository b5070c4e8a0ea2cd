"""Run a query over a data folder and write its result.

    python -m mediaspend.jobs spend_base --data /data/landed --out /data/reports

The result goes to ``<out>/<query>`` as Parquet. Weekly spend and search
reports are also exported as files per advertiser below
``<out>/<query>_files``. Rows and report files that a query has to leave out go
to ``<out>/<query>_rejects``, and the plan validation's result is the
quarantine table of flagged plan lines.

Landed files become tables of the data folder first:

    python -m mediaspend.jobs land --table verification_daily --files /data/vendor --data /data/landed
"""

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from mediaspend.plans import (
    analytics, approx, audits, corrections, delivery, exports, models, reports, search, single_count, spend, versions,
)
from mediaspend.session import build_session
from mediaspend.sources.files import workbooks_by_advertiser, write_workbook_files
from mediaspend.sources.landing import READERS, land
from mediaspend.streaming import report_files, silence, streams

MODULES = (spend, delivery, search, audits, corrections, versions, analytics, reports, exports, approx, models, streams,
           report_files, silence, single_count)


def _is_query(module, name: str, f) -> bool:
    """Whether ``f`` is a public function of the module over (spark, data_dir)."""
    return (inspect.isfunction(f) and f.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


QUERIES = {name: f for module in MODULES for name, f in vars(module).items() if _is_query(module, name, f)}

# Reports whose rows are also delivered as CSV folders and workbooks, with their file columns.
SPEND_EXPORTS = {
    "spend_base": ["supplier", "spend", "week_year", "week"],
    "spend_cpa": ["supplier", "spend", "week_year", "week", "start_date", "end_date"],
    "spend_video": ["supplier", "spend", "week_year", "week", "start_date", "end_date"],
    "spend_package_iso": ["supplier", "spend", "week_year", "week", "matched_week"],
}
# Reports delivered as workbooks alone, with the order of their rows.
WORKBOOKS = {
    "search_tactic_weekly": ["week_year", "week", "tactic"],
    "search_account_weekly": ["week_year", "week"],
}
REJECTS = {
    "adserver_ingest": delivery.adserver_ingest_rejects,
    "verification_ingest": delivery.verification_ingest_rejects,
    "spend_base": delivery.undated_delivery,
    "report_footer_check": reports.report_footer_rejects,
}

def run(spark: SparkSession, query: str, data_dir: str, out: str) -> DataFrame:
    result = QUERIES[query](spark, data_dir)
    target = f"{out.rstrip('/')}/{query}"
    result.write.mode("overwrite").parquet(target)
    if query in SPEND_EXPORTS:
        exports.export_spend(spark.read.parquet(target), f"{target}_files", SPEND_EXPORTS[query])
    if query in WORKBOOKS:
        rows = spark.read.parquet(target)
        books = workbooks_by_advertiser(rows, [c for c in rows.columns if c != "advertiser"], WORKBOOKS[query])
        write_workbook_files(books, f"{target}_files", "search.xlsx").count()
    if query in REJECTS:
        REJECTS[query](spark, data_dir).write.mode("overwrite").parquet(f"{target}_rejects")
    return result


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=["land", *sorted(QUERIES)])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="folder receiving the results of a query")
    parser.add_argument("--table", choices=sorted(READERS), help="table that landed files belong to")
    parser.add_argument("--files", help="folder of landed files")
    parser.add_argument("--advertiser", help="advertiser of files that do not name one")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if not (args.table and args.files if args.query == "land" else args.out):
        parser.error("land needs --table and --files; a query needs --out")
    spark = build_session(args.master)
    if args.query == "land":
        return land(spark, args.table, args.files, args.data, args.advertiser)
    run(spark, args.query, args.data, args.out)


if __name__ == "__main__":
    main()
