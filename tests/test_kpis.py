import pytest


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_one_scan_scorecard_equals_composed(spark, request, folder):
    from stockpulse.operators import scorecard
    from stockpulse.plans.cleaned import order_lines_clean

    lines = order_lines_clean(spark, request.getfixturevalue(folder))
    one = {r.category_name: r for r in scorecard.category_scorecard(lines).collect()}
    composed = {r.category_name: r for r in scorecard.category_scorecard_composed(lines).collect()}
    assert set(one) == set(composed)
    for k, r in one.items():
        c = composed[k]
        for col in ("cv_score", "segment", "quadrant", "loss_flag", "rop", "high_risk"):
            assert r[col] == c[col], (k, col)
        assert r.total_sales == pytest.approx(c.total_sales, rel=1e-12)
        assert r.avg_profit == pytest.approx(c.avg_profit, rel=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_top_category_daily_equals_two_pass_form(spark, request, folder):
    from pyspark.sql import functions as F

    from stockpulse.operators import demand
    from stockpulse.plans.cleaned import order_lines_clean

    lines = order_lines_clean(spark, request.getfixturevalue(folder))
    top = demand.top_categories(lines, n=5).select("category_name")
    two = demand.daily_demand(lines).join(F.broadcast(top), "category_name", "left_semi")
    one = demand.top_category_daily(lines, n=5)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
