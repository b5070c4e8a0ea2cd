import pytest

from mediaspend.plans import delivery, reference_sql
from tests.oracle import assert_same_rows, run_sql

QUERIES = [
    "adserver_ingest", "adserver_ingest_rejects", "verification_ingest", "verification_ingest_rejects", "plan_ingest", "delivery_weekly_aligned", "week_calendar",
    "report_select", "site_weekly_delivery", "package_weekly_delivery", "placement_package_map",
    "campaign_verified_weekly", "adserver_latest_restatement", "exact_duplicate_audit", "late_arrival_report",
]


@pytest.mark.parametrize("name", QUERIES)
def test_delivery_matches_reference_sql(spark, sf01, name):
    got = getattr(delivery, name)(spark, sf01)
    want = run_sql(sf01, reference_sql(name))
    assert_same_rows(got, want)
