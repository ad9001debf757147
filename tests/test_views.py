"""Policy views on a small made-up policy."""

import pytest

from stockpulse.operators import policy_views as views
from stockpulse.operators import scenarios

COLS = "category_name string, avg_daily_demand double, std_daily_demand double, avg_lead_time double, " \
       "std_lead_time double, safety_stock double, cycle_stock double, rop double"

# Made-up policy rows; Café & Tea and Cleats tie on ROP, Tents has equal stocks.
POLICY = [
    ("Café & Tea", 10.0, 2.0, 3.0, 1.0, 20.0, 30.0, 50.0),
    ("Cleats", 70.0, 16.0, 3.5, 1.6, 195.0, 246.0, 50.0),
    ("Tents", 5.0, 4.0, 2.0, 1.0, 12.0, 12.0, 24.0),
    ("Yoga Mats", 8.0, 9.0, 4.0, 2.0, 40.0, 32.0, 72.0),
]


@pytest.fixture(scope="module")
def policy(spark):
    return spark.createDataFrame(POLICY, COLS)


def test_search_ignores_case_with_unicode_folding(policy):
    rows = views.policy_search(policy, pattern="CAFÉ").collect()
    assert [r.category_name for r in rows] == ["Café & Tea"]


def test_search_ranks_with_ties_by_name(policy):
    rows = views.policy_search(policy).collect()
    assert [(r.rank, r.category_name) for r in rows] == [(1, "Yoga Mats"), (2, "Café & Tea"), (3, "Cleats"), (4, "Tents")]
    by_name = views.policy_search(policy, sort_by="category_name").collect()
    assert [r.category_name for r in by_name] == sorted(p[0] for p in POLICY)


def test_malformed_pattern_is_an_error(policy):
    with pytest.raises(ValueError, match="malformed"):
        views.policy_search(policy, pattern="(Cleats")


def test_unknown_sort_column_is_an_error(policy):
    with pytest.raises(ValueError, match="sort_by"):
        views.policy_search(policy, sort_by="margin")


def test_summary_counts_follow_and_ignore_the_search(policy):
    row = views.policy_summary(policy, pattern="^c").first()
    assert (row.categories_shown, row.categories_total, row.high_risk_count) == (2, 4, 1)
    assert (row.max_rop, row.max_rop_category) == (72.0, "Yoga Mats")


def test_summary_of_empty_policy(spark):
    row = views.policy_summary(spark.createDataFrame([], COLS)).first()
    assert (row.categories_shown, row.categories_total, row.high_risk_count) == (0, 0, 0)
    assert row.max_rop is None and row.max_rop_category is None


def test_equal_stocks_are_not_high_risk(policy):
    flags = {r.category_name: r.high_risk for r in views.high_risk_flags(policy).collect()}
    assert flags == {"Café & Tea": False, "Cleats": False, "Tents": False, "Yoga Mats": True}


def test_drift_states(spark, policy):
    published = spark.createDataFrame(
        [("Cleats", 70.0, 16.0, 3.5, 1.6, 195.0, 246.0, 40.0), ("Skates", 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 0.0)], COLS
    )
    rows = {r.category_name: r for r in views.policy_drift(policy, published).collect()}
    assert rows["Cleats"].state == "both" and rows["Cleats"].rop_change == 10.0 and rows["Cleats"].pct_change == 25.0
    assert rows["Skates"].state == "retired" and rows["Skates"].rop_current is None
    assert rows["Tents"].state == "new" and rows["Tents"].pct_change is None


def test_scenario_lists_unknown_empty_and_default(spark, policy):
    table = spark.createDataFrame(
        [(1, "99%", 2.0, ["Cleats", "Nowhere"], "named"), (2, "95%", 1.0, [], "empty"), (3, "95%", 1.0, None, "default")],
        "scenario_id long, service_level string, lead_time_multiplier double, category_names array<string>, label string",
    )
    rows = scenarios.policy_scenarios(policy, table, default_n=2).collect()
    got = sorted((r.scenario_id, r.category_name) for r in rows)
    assert got == [(1, "Cleats"), (3, "Café & Tea"), (3, "Yoga Mats")]
    assert all(r.rop_delta == 0 for r in rows if r.scenario_id == 3)
    totals = {r.scenario_id: r for r in scenarios.scenario_totals(spark.createDataFrame(rows), table).collect()}
    assert totals[2].categories == 0 and totals[2].rop_base_total == 0 and totals[2].pct_change is None


def test_java_only_pattern_syntax_is_accepted(policy):
    rows = views.policy_search(policy, pattern="(?<word>yoga) mats").collect()
    assert [r.category_name for r in rows] == ["Yoga Mats"]
