"""Streaming and incremental jobs: final tables equal the batch queries,
also when a run is stopped and resumed with more files landed."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mediaspend.plans import delivery, reference_sql, reports, search, spend
from mediaspend.sources.tables import read_table
from mediaspend.streaming import report_files, silence, streams
from tests.made_up import data_folder
from tests.oracle import assert_same_rows, run_sql
from tests.test_corrections import D, ad as served, line


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, source_dir: str, names, parts: int, first: bool) -> str:
    """Copy tables into a landing folder as several files, split by landing
    day: the earlier half when ``first``, else the later half. Tables without
    a time column land whole with the first half."""
    land = _land.folder
    for name in names:
        df = read_table(spark, source_dir, name)
        order = "landed_at" if "landed_at" in df.columns else ("day" if "day" in df.columns else None)
        target = os.path.join(land, f"{name}.parquet")
        if order is None:
            if first:
                df.write.mode("append").parquet(target)
            continue
        key = F.unix_date(F.to_date(order))
        mid = df.select(F.percentile_approx(key, 0.5)).first()[0]
        half = df.where(key <= mid) if first else df.where(key > mid)
        half.repartitionByRange(parts, order).write.mode("append").parquet(target)
    return land


def test_streams_resume_and_match_batch(spark, sf001):
    _land.folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="streams-")
    names = ["adserver_daily", "verification_daily", "search_a_daily", "search_b_daily", "media_plan"]
    land = _land(spark, sf001, names, 3, first=True)
    for run in range(2):
        ad = streams.adserver_stream_weekly(spark, land, os.path.join(state, "ad"), max_files_per_trigger=1)
        ver = streams.verification_stream_weekly(spark, land, os.path.join(state, "ver"), max_files_per_trigger=1)
        se = streams.search_stream_daily(spark, land, os.path.join(state, "se"), max_files_per_trigger=1)
        sp_ = streams.spend_stream_refresh(spark, land, os.path.join(state, "sp"), max_files_per_trigger=2)
        if run == 0:
            partial_spend = _rows(sp_)
            _land(spark, sf001, names[:4], 2, first=False)
    assert partial_spend != _rows(spend.spend_base(spark, sf001))
    want_ad = delivery.adserver_ingest(spark, sf001)  # same rows as the table minus unusable ones
    assert want_ad.count() > 0
    full_ad = read_table(spark, sf001, "adserver_daily").where("date IS NOT NULL")
    assert ad.agg(F.sum("rows")).first()[0] == full_ad.count()
    assert _rows(sp_) == _rows(spend.spend_base(spark, sf001))
    daily = search.engine_rows(spark, sf001).groupBy("engine", "advertiser", "day").agg(F.sum("cost").alias("c"))
    got = {(r.engine, r.advertiser, r.day): r.cost for r in se.collect()}
    for r in daily.collect():
        assert abs((got[(r.engine, r.advertiser, r.day)] or 0) - (r.c or 0)) < 1e-6
    ver_rows = delivery.verification_ingest(spark, sf001).count()
    assert ver.agg(F.sum("rows")).first()[0] == ver_rows
    rejects = spark.read.parquet(os.path.join(state, "ver", "rejects"))
    assert rejects.count() == delivery.verification_ingest_rejects(spark, sf001).count()


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [0, 1])
def test_spend_survives_a_stop_inside_a_batch(spark, sf001, monkeypatch, writes):
    """The job stops in its second batch before or after the totals of delivery
    are appended, and is started again with another batch size and an older file."""
    land, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="incr-")
    ad = read_table(spark, sf001, "adserver_daily")
    oldest = ad.orderBy("landed_at", "file_id").first().file_id
    ad.where(F.col("file_id") != oldest).repartition(4).write.parquet(f"{land}/adserver_daily.parquet")
    for name in ("verification_daily", "media_plan"):
        read_table(spark, sf001, name).repartition(2).write.parquet(f"{land}/{name}.parquet")

    append, done = streams.UpdatedTable.append, []

    def stopping(self, changed, batch):
        if len(done) == 2 + writes:
            raise Stopped
        append(self, changed, batch)
        done.append(batch)

    with monkeypatch.context() as m:
        m.setattr(streams.UpdatedTable, "append", stopping)
        with pytest.raises(StreamingQueryException):
            streams.spend_incremental_refresh(spark, land, state, files_at_once=1)
    ad.where(F.col("file_id") == oldest).write.mode("append").parquet(f"{land}/adserver_daily.parquet")
    got = streams.spend_incremental_refresh(spark, land, state, files_at_once=1000)
    assert _rows(got) == _rows(spend.spend_base(spark, sf001))


def test_report_files_load_once_across_restarts(spark, sf01):
    land, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="reports-")
    exports = read_table(spark, sf01, "report_exports")
    ok = reports.report_footer_check(spark, sf01).where("status = 'ok'").select("export_id")
    want = reports.report_export_parse(spark, sf01).join(ok, "export_id", "left_semi")
    for part in (0, 1):
        exports.where(F.col("export_id") % 2 == part).repartition(3).write.mode("append").parquet(f"{land}/report_exports.parquet")
        got = report_files.report_export_ingest(spark, land, state)
        assert _rows(got) == _rows(want.where(F.col("export_id") % 2 == 0) if part == 0 else want)


def test_newest_report_file_supplies_the_day(spark):
    """Made-up files: week 1 is exported again with a day less; a newer export breaks off."""
    def report(rows, total=None, dates="01/01/17 - 01/07/17"):
        lines = [f"S,P,A,2017-01-0{day},{n},1" for day, n in rows]
        footer = [f"Grand Total:,---,---,---,{total},{len(rows)}"] if total is not None else []
        head = ["Title", "", f"Date Range,{dates}", "", "Report Fields", "Site (DCM),Package/Roadblock,Placement,Date,Impressions,Clicks"]
        return "\n".join([*head, *lines, *footer])

    files = [
        (1, "2017-01-08 01:00:00", report([(1, 10), (2, 20)], 30)), (2, "2017-01-09 01:00:00", report([(1, 11), (9, 5)], 16)),
        (3, "2017-01-10 01:00:00", report([(1, 12)])), (4, "2017-01-07 01:00:00", report([(8, 7)], 7, "01/08/17 - 01/08/17")),
    ]
    folder, state = tempfile.mkdtemp(prefix="folder-"), tempfile.mkdtemp(prefix="reports-")
    rows = spark.createDataFrame([("A", *f) for f in files], "advertiser string, export_id long, generated_at string, content string")
    want = [(2, 1, "2017-01-01", 11), (4, 1, "2017-01-08", 7)]
    short = lambda df: sorted((r.export_id, r.line_no, str(r.date), r.impressions) for r in df.collect())
    for ids in ([3, 2], [4, 1]):  # newer files land first
        rows.where(F.col("export_id").isin(ids)).write.mode("append").partitionBy("advertiser", "export_id", "generated_at").text(folder)
        streamed = report_files.current_reports(report_files.files_landing_in_folder(spark, folder, files_at_once=1), state)
        assert short(streamed) == (want if 1 in ids else want[:1])
    assert short(report_files.current_reports(report_files.files_in_folder(spark, folder))) == want


def test_a_late_row_withdraws_its_alert(spark):
    """The flight runs from 2 to 9 January; the placement is silent from 3 to 5 and from 7 on."""
    data = data_folder(
        spark, adserver_daily=[served("PAAAAA_x", D(2017, 1, d), n) for d, n in ((2, 5), (6, 5), (7, 0))] + [served("PBBBBB_x", D(2017, 1, 12), 1)],
        media_plan=[line("PAAAAA_x", "CPM", flight_start="2017-01-09", flight_end="2017-01-02")],
    )
    state, late = tempfile.mkdtemp(prefix="alerts-"), f"{data}/adserver_daily.parquet"
    alerts = lambda: sorted((r.silent_from.day, r.silent_to.day, r.days, r.resumed) for r in silence.silent_placement_alerts(spark, data, state).collect())
    assert alerts() == [(3, 5, 3, True), (7, 9, 3, False)]
    read_table(spark, data, "adserver_daily").where("impressions = 0").selectExpr(
        "* except (impressions, date)", "4L AS impressions", "DATE'2017-01-04' AS date").write.mode("append").parquet(late)
    assert alerts() == [(7, 9, 3, False)]


def test_alerts_match_reference_sql(spark, sf01, odd_dir):
    for data in (sf01, odd_dir):
        assert_same_rows(silence.silent_placement_alerts(spark, data), run_sql(data, reference_sql("silent_placement_alerts")))
