import pytest

from mediaspend.plans import reference_sql, search
from tests.oracle import assert_same_rows, run_sql

QUERIES = [
    "search_campaign_weekly", "search_tactic_weekly", "search_account_weekly", "search_account_weekly_all",
    "unmapped_search_campaigns", "search_tactic_conflicts",
]


def test_cpc_is_ratio_of_sums(spark, sf01):
    rows = search.search_tactic_weekly(spark, sf01).where("clicks > 0 AND cost IS NOT NULL").limit(50).collect()
    assert rows
    for r in rows:
        assert abs(r.cpc - r.cost / r.clicks) < 1e-12
