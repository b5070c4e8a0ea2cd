import pytest

from mediaspend.plans import reference_sql, spend
from tests.oracle import assert_same_rows, run_sql

QUERIES = [
    "spend_base", "spend_cpa", "spend_video", "spend_package_iso", "spend_totals",
    "spend_one_week", "plan_line_weekly_price",
]


@pytest.mark.parametrize("profile", ["BASE", "CPA", "VIDEO", "PACKAGE_ISO", "ALL_METHODS"])
def test_sparse_spend_equals_dense_grid(spark, odd_dir, profile):
    from mediaspend.operators import spend as sp
    from mediaspend.plans.inputs import Inputs

    p = getattr(sp, profile)
    inp = Inputs(spark, odd_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, p)
    sparse = sp.supplier_week_spend(inp.plan, delivery, p)
    dense = sp.supplier_spend_from_grid(sp.line_week_prices(inp.plan, delivery, p), p)
    key = ["advertiser", "supplier", "week_year", "week"]
    a = {tuple(r[k] for k in key): tuple(r)[4:] for r in sparse.collect()}
    b = {tuple(r[k] for k in key): tuple(r)[4:] for r in dense.collect()}
    assert a == b


def test_spend_does_not_depend_on_partitioning(spark, sf01):
    first = sorted(spend.spend_base(spark, sf01).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(spend.spend_base(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
