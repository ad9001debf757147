import pytest
from pyspark.sql import functions as F

from stockpulse.operators import scenarios as operators
from stockpulse.plans import scenarios as plans
from tests.oracle import assert_same_rows

QUERIES = [
    ("policy_scenarios", plans.policy_scenarios, plans.POLICY_SCENARIOS_SQL),
    ("scenario_totals", plans.scenario_totals, plans.SCENARIO_TOTALS_SQL),
    ("scenario_deltas", plans.scenario_deltas, plans.SCENARIO_DELTAS_SQL),
    ("scenario_grid", plans.scenario_grid, plans.SCENARIO_GRID_SQL),
]


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, name, query, sql):
    base = request.getfixturevalue(folder)
    n = assert_same_rows(query(spark, base), sql, base)
    assert n > 0


def test_baseline_setting_has_zero_delta(spark, sf001):
    grid = plans.scenario_grid(spark, sf001)
    base = grid.where((F.col("service_level") == "95%") & (F.col("lead_time_multiplier") == 1.0))
    assert base.count() > 0
    assert base.where(F.col("rop_delta") != 0).count() == 0


def test_rop_never_falls_as_z_or_multiplier_rises(spark, sf001):
    rows = plans.scenario_grid(spark, sf001).collect()
    z = {"90%": 1.282, "95%": 1.645, "99%": 2.326}
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category_name, []).append((z[r.service_level], r.lead_time_multiplier, r.rop_new))
    for cat, pts in by_cat.items():
        for a in pts:
            for b in pts:
                if a[0] <= b[0] and a[1] <= b[1]:
                    assert a[2] <= b[2] + 1e-9, (cat, a, b)


def test_grid_of_any_size(spark):
    policy = spark.createDataFrame(
        [("Tents", 8.0, 0.0, 3.0, 1.0), ("Maps", 3.0, 1.0, 4.0, 0.0)],
        "category_name string, avg_daily_demand double, std_daily_demand double, avg_lead_time double, std_lead_time double",
    )
    grid = spark.range(120_000).selectExpr(
        "id AS scenario_id", "'95%' AS service_level", "0.5 + id / 100000 AS lead_time_multiplier", "'grid' AS label"
    )
    rows = operators.scenario_grid(policy, grid)
    assert rows.count() == 240_000
    assert rows.select("scenario_id", "category_name").distinct().count() == 240_000
