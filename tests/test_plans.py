"""Physical plan checks: pricing stays in the JVM, windows are partitioned,
filters and column pruning reach the scans."""

from mediaspend.operators import spend as operators_spend
from mediaspend.plans import analytics, delivery, reports, search, spend
from mediaspend.session import stored


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pricing_runs_without_python(spark, sf001):
    for df in (spend.spend_base(spark, sf001), spend.spend_video(spark, sf001), spend.plan_line_weekly_price(spark, sf001),
               reports.report_export_parse(spark, sf001), search.search_tactic_weekly(spark, sf001)):
        text = _plan(df)
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_windows_are_partitioned(spark, sf001):
    text = spend.spend_cpa(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line and "windowspecdefinition" in line]
    assert windows
    for line in windows:
        assert "windowspecdefinition(advertiser" in line


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = _plan(delivery.report_select(spark, sf001))
    assert "PushedFilters: [IsNotNull(report_id), EqualTo(report_id," in text
    text = _plan(search.search_account_weekly(spark, sf001))
    assert "EqualTo(account," in text and "ReadSchema: struct<advertiser:string,day:date,account:string,impressions:bigint,clicks:bigint,cost:double>" in text


def test_spend_reads_each_feed_once(spark, sf001, monkeypatch):
    """The weekly totals scan each feed once; the reports start from them."""
    written = []

    def watched(df, job):
        written.append(_plan(df))
        return stored(df, job)

    monkeypatch.setattr(operators_spend, "stored", watched)
    for query in (spend.spend_base, spend.spend_video, analytics.budget_pacing, spend.spend_one_week):
        written.clear()
        text = _plan(query(spark, sf001))
        assert "adserver_daily" not in text and "verification_daily" not in text
        assert [(w.count("adserver_daily.parquet"), w.count("verification_daily.parquet")) for w in written] == [(1, 1)]
    assert "GreaterThanOrEqual(date," in written[0]
