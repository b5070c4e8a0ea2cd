"""Steps that have to stay small when the feeds are large."""

import datetime as dt
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.functions.digests import digest
from mediaspend.operators import spend as sp
from mediaspend.plans import delivery, reports
from mediaspend.plans.inputs import Inputs
from mediaspend.sources.tables import SCHEMAS, table_path


def plan_of(df: DataFrame) -> str:
    """The physical plan, in which a step stands above those that it reads."""
    return df._jdf.queryExecution().executedPlan().toString()


def lines_and_delivery(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    inp = Inputs(spark, folder)
    return inp.plan, sp.weekly_delivery(inp.adserver, inp.verification, sp.ALL_METHODS)


def test_idle_prices_are_dealt_out_before_they_are_summed_up(spark, sf001):
    plan = plan_of(sp.supplier_week_spend(*lines_and_delivery(spark, sf001), sp.ALL_METHODS))
    above = plan[:plan.index("Union")]
    assert above.count("HashAggregate") == 2 and above.rindex("HashAggregate") < above.index("Exchange")


def test_reports_choose_their_days_before_the_latest_file_is_found(spark, sf001):
    plan = plan_of(reports.report_day_reconcile(spark, sf001))
    assert plan.rindex("LeftSemi") > plan.index("Window [")


def test_the_grid_of_lines_and_weeks_is_never_shuffled(spark, sf001):
    plan = plan_of(sp.line_week_prices(*lines_and_delivery(spark, sf001), sp.ALL_METHODS))
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_latest_rows_are_those_of_the_restatement(spark):
    # Made-up delivery: a day sent again with other counts, a row loaded twice,
    # two rows alike but for the package, missing values.
    day, early, late = dt.date(2017, 1, 2), dt.datetime(2017, 1, 3), dt.datetime(2017, 2, 3)
    rows = [
        ("A", 1, 1, early, "S", "PK", "PAAAAA", day, 5, 1, None), ("A", 1, 2, late, "S", "PK", "PAAAAA", day, 7, 1, None),
        ("A", 1, 2, late, "S", "PK", "PAAAAA", day, 7, 1, None), ("A", 1, 2, late, "S", None, "PAAAAA", day, 7, 1, None),
        ("A", 1, 1, None, "S", "PK", "PBBBBB", day, 3, None, 2), ("B", 1, 1, early, "S", "PK", "PAAAAA", day, 5, 1, None),
        ("A", 1, 1, early, "S", "PK", None, day, 5, 1, None), ("A", 1, 1, early, "S", "PK", "PAAAAA", None, 5, 1, None),
    ]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows, SCHEMAS["adserver_daily"]).write.parquet(table_path(folder, "adserver_daily"))
    columns = ["advertiser", "placement", "impressions", "clicks"]
    got = delivery.latest_rows(Inputs(spark, folder).raw("adserver_daily"), *columns)
    kept = [("A", "PAAAAA", 7, 1), ("A", "PAAAAA", 7, 1), ("A", "PBBBBB", 3, None), ("B", "PAAAAA", 5, 1)]
    assert sorted(map(tuple, got.collect()), key=str) == kept
    assert sorted(map(tuple, delivery.adserver_latest_restatement(spark, folder).select(*columns).collect()), key=str) == kept


def test_repeats_are_counted_without_moving_names(spark, sf001):
    plan = plan_of(delivery.exact_duplicate_audit(spark, sf001))
    assert not [line for line in plan.splitlines() if "Exchange" in line and "placement" in line]
    # Pairs of made-up rows that differ though their texts run together alike, and one pair that is equal.
    rows = [("a", "bc", 0.0), ("ab", "c", 0.0), (None, "a", 0.0), ("", "a", 0.0), ("-", None, 0.0), (None, "-", 0.0),
            ("x", "y", 0.0), ("x", "y", -0.0)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    assert df.select(F.count_distinct(digest(df))).first()[0] == len(rows) - 1
