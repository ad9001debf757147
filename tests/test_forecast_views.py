import pytest

from stockpulse.plans import forecasting as plans
from stockpulse.plans import policy
from tests.oracle import assert_same_rows

QUERIES = [
    ("series_profile", plans.series_profile, plans.SERIES_PROFILE_SQL),
    ("forecast_calendar", plans.forecast_calendar, plans.FORECAST_CALENDAR_SQL),
    ("weekday_baseline_forecast", plans.weekday_baseline_forecast, plans.WEEKDAY_BASELINE_FORECAST_SQL),
    ("forecast_vs_actuals", plans.forecast_vs_actuals, plans.FORECAST_VS_ACTUALS_SQL),
    ("forecast_summary", plans.forecast_summary, plans.FORECAST_SUMMARY_SQL),
    ("peak_risk_day", plans.peak_risk_day, plans.PEAK_RISK_DAY_SQL),
    ("procurement_plan", plans.procurement_plan, plans.PROCUREMENT_PLAN_SQL),
    ("forecast_policy_gap", plans.forecast_policy_gap, plans.FORECAST_POLICY_GAP_SQL),
    ("stock_cover_days", policy.stock_cover_days, policy.STOCK_COVER_DAYS_SQL),
    ("forecast_accuracy", plans.forecast_accuracy, plans.FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, base), sql, base)
    assert n > 0
