import pytest

from stockpulse.plans import policy as plans
from tests.oracle import assert_same_rows

QUERIES = [
    ("policy_input", plans.policy_input, plans.POLICY_INPUT_SQL),
    ("demand_stats", plans.demand_stats, plans.DEMAND_STATS_SQL),
    ("lead_time_stats", plans.lead_time_stats, plans.LEAD_TIME_STATS_SQL),
    ("inventory_policy", plans.inventory_policy, plans.INVENTORY_POLICY_SQL),
    ("product_policy", plans.product_policy, plans.PRODUCT_POLICY_SQL),
    ("market_policy", plans.market_policy, plans.MARKET_POLICY_SQL),
    ("top_reorder_points", plans.top_reorder_points, plans.TOP_REORDER_POINTS_SQL),
    ("high_risk_flags", plans.high_risk_flags, plans.HIGH_RISK_FLAGS_SQL),
    ("policy_search", plans.policy_search, plans.POLICY_SEARCH_SQL),
    ("policy_summary", plans.policy_summary, plans.POLICY_SUMMARY_SQL),
    ("policy_snapshot_load", plans.policy_snapshot_load, plans.POLICY_SNAPSHOT_LOAD_SQL),
    ("policy_drift", plans.policy_drift, plans.POLICY_DRIFT_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, base), sql, base)
    assert n > 0


def test_policy_and_forecast_by_product_name(spark, sf001):
    from stockpulse.operators import demand
    from stockpulse.operators import forecast
    from stockpulse.operators import policy as ops
    from stockpulse.plans.cleaned import order_lines_clean

    keys = ("category_name", "product_name")
    lines = order_lines_clean(spark, sf001)
    by_name = ops.inventory_policy(lines, keys=keys)
    n = assert_same_rows(by_name, plans._policy_sql(list(keys)), sf001)
    assert n > 0
    fitted = forecast.demand_forecast(demand.daily_demand(lines, keys), keys)
    assert fitted.select(*keys).distinct().count() > 0
