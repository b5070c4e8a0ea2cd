from mediaspend.sources.reports import footer_check, parse_report_rows

# Made-up report files covering the layout variants.
WITH_DATE = "\n".join([
    "Delivery report",
    "",
    "Date Range,10/22/17 - 10/28/17",
    'Metric Notes,"a, b"',
    "",
    "Report Fields",
    "Site (DCM),Package/Roadblock,Placement,Date,Impressions,Clicks",
    '"Site, Inc",PKG001_a,PLC001_b,2017-10-22,100,3',
    "",
    'Other,PKG002,"PLC002 ""q"", x",2017-10-23,50,1',
    "Grand Total:,---,---,---,150,4",
])
NO_DATE_NO_FOOTER = "\r\n".join([
    "Delivery report", "", "Date Range,01/01/18 - 01/07/18", "", "Report Fields",
    "Site (DCM),Package/Roadblock,Placement,Impressions,Clicks", "S,P,PL,7,1", "S,,PL2,8,0",
])
BAD_FOOTER = "\n".join(["t", "Report Fields", "Site (DCM),Package/Roadblock,Placement,Impressions,Clicks",
                        "S,P,PL,7,1", "Grand Total:,---,---,9,1"])
NO_MARKER = "just text\nno block here"


def _exports(spark):
    rows = [(1, "A", "a.csv", WITH_DATE), (2, "A", "b.csv", NO_DATE_NO_FOOTER), (3, "B", "c.csv", BAD_FOOTER),
            (4, "B", "d.csv", NO_MARKER)]
    return spark.createDataFrame(rows, "export_id long, advertiser string, file_name string, content string") \
        .selectExpr("*", "timestamp_ntz'2018-01-01 00:00:00' AS generated_at")


def test_parse_binds_by_header_and_drops_footer(spark):
    got = {(r.export_id, r.line_no): r for r in parse_report_rows(_exports(spark)).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    r = got[(1, 1)]
    assert (r.site, r.package, r.placement, str(r.date), r.impressions, r.clicks) == ("Site, Inc", "PKG001_a", "PLC001_b", "2017-10-22", 100, 3)
    assert got[(1, 2)].placement == 'PLC002 "q", x'
    assert str(got[(1, 1)].range_start) == "2017-10-22" and str(got[(1, 1)].range_end) == "2017-10-28"
    assert got[(2, 1)].date is None and got[(2, 2)].package is None and got[(2, 2)].impressions == 8
    assert got[(3, 1)].range_start is None


def test_footer_status(spark):
    got = {r.export_id: r for r in footer_check(_exports(spark)).collect()}
    assert got[1].status == "ok" and (got[1].data_rows, got[1].sum_impressions, got[1].sum_clicks) == (2, 150, 4)
    assert got[2].status == "missing_footer" and got[2].footer_impressions is None
    assert got[3].status == "mismatch" and got[3].footer_impressions == 9
    assert got[4].data_rows == 0 and got[4].sum_impressions == 0 and got[4].status == "missing_footer"
