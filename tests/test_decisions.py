"""Planning decisions against DuckDB SQL and against results worked out by hand."""

import datetime as dt
import math

import pytest

from stockpulse.operators import assortment, policy_backtest, responses
from stockpulse.plans import decisions as plans
from tests.oracle import assert_same_rows

LINES = (
    "category_name string, product_card_id bigint, order_date date, order_date_dateorders string, order_item_quantity double, "
    "days_for_shipping_real double, days_for_shipment_scheduled double, shipping_mode string, order_status string, "
    "order_profit_per_order double, order_item_product_price double"
)


def _lines(spark, rows):
    """Made-up lines of (category, product, day of 2020, quantity, real and promised lead time, mode, status, profit, price)."""
    full = []
    for category, product, day, quantity, real, promised, mode, status, profit, price in rows:
        date = None if day is None else dt.date(2020, 1, 1) + dt.timedelta(days=day)
        full.append((category, product, date, "text", quantity, real, promised, mode, status, profit, price))
    return spark.createDataFrame(full, LINES)


QUERIES = ["policy_backtest", "lead_time_responses", "rationalisation_list", "product_purchase_list"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(plans, name)(spark, base), getattr(plans, f"{name.upper()}_SQL"), base) > 0


def test_backtest_equals_a_double_loop(spark):
    rows = []
    for i in range(400):
        category = "ABC"[i % 3] if i % 7 else "A"
        rows.append((category, 1, i * 37 % 120, float(i % 9), [0.0, 1.0, 2.5, 6.0][i % 4], None, None, "CLOSED", None, None))
    rows += [("only late", 1, 110, 5.0, 1.0, None, None, "CLOSED", None, None), ("only early", 1, 3, 5.0, 1.0, None, None, "CLOSED", None, None)]
    rows += [("A", 1, None, 5.0, 99.0, None, None, "CLOSED", None, None), ("A", 1, 115, 1e6, 1.0, None, None, "CANCELED", None, None)]
    got = {r.category_name: r for r in policy_backtest.policy_backtest(_lines(spark, rows), holdout=30).collect()}
    dated = [r for r in rows if r[2] is not None and r[7] != "CANCELED"]
    last = max(r[2] for r in dated)
    assert set(got) == {"A", "B", "C", "only early"}
    for category, found in got.items():
        own = [r for r in dated if r[0] == category]
        trials = [(r[2], math.ceil(r[4])) for r in own if r[2] > last - 30 and r[2] + math.ceil(r[4]) <= last]
        demands = [sum(r[3] for r in own if day < r[2] <= day + days) for day, days in trials]
        covered = sum(d <= found.rop for d in demands)
        assert (found.trials, found.covered) == (len(trials), covered)
        assert found.service_pct == (100 * covered / len(trials) if trials else None)
    plans_text = policy_backtest.policy_backtest(_lines(spark, rows), holdout=30)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plans_text and "Cartesian" not in plans_text


def test_later_lines_never_change_the_reorder_point(spark):
    early = [("A", 1, day, 4.0 + day % 3, 2.0, None, None, "CLOSED", None, None) for day in range(40)]
    end = [("B", 1, 70, 1.0, 1.0, None, None, "CLOSED", None, None)]
    more = [("A", 1, 60, 500.0, 9.0, None, None, "CLOSED", None, None)]
    rops = [
        {r.category_name: r.rop for r in policy_backtest.policy_backtest(_lines(spark, rows), holdout=30).collect()}["A"]
        for rows in (early + end, early + end + more)
    ]
    assert rops[0] == rops[1]


def test_responses_by_hand(spark):
    # Two days with 10 units each: no deviation of demand, so only lead times matter.
    rows = [
        ("A", 1, 0, 10.0, 2.0, 3.0, "air", "CLOSED", None, None),
        ("A", 1, 1, 10.0, 4.0, 3.0, "sea", "CLOSED", None, None),
        ("one mode", 1, 1, 10.0, 4.0, None, "sea", "CLOSED", None, None),
        ("no date", 1, None, 10.0, 4.0, 1.0, "sea", "CLOSED", None, None),
    ]
    got = {(r.category_name, r.response, r.shipping_mode): r for r in responses.lead_time_responses(_lines(spark, rows)).collect()}
    assert set(got) == {("A", "shift", "air"), ("A", "shift", "sea"), ("A", "renegotiate", None), ("one mode", "shift", "sea")}
    # Now: mean 3, deviation 1.414, safety stock 1.645 * 10 * 1.414 = 23.3, reorder point 53.3.
    assert [got["A", "shift", m].rop_saving for m in ("air", "sea")] == [33.3, 13.3]
    assert got["A", "renegotiate", None].rop_saving == 23.3 and got["A", "renegotiate", None].lines == 2
    assert got["one mode", "shift", "sea"].rop_saving == 0


def test_responses_read_the_lines_once(spark, sf0001):
    plan = plans.lead_time_responses(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_products_without_profit_by_hand(spark):
    rows = [
        ("A", 1, 0, 10.0, 2.0, None, None, "CLOSED", 0.1, 5.0),
        ("A", 1, 1, 20.0, 2.0, None, None, "CLOSED", 0.2, 7.0),
        ("A", 1, 1, 20.0, 2.0, None, None, "CANCELED", -0.3, None),  # profits add up to nothing
        ("A", 2, 1, 20.0, 2.0, None, None, "CLOSED", 1.0, 7.0),
        ("A", 3, 1, 20.0, 2.0, None, None, "CLOSED", None, 7.0),
        ("A", 4, 1, 20.0, 2.0, None, None, "CLOSED", -1.0, None),
        ("A", 5, 1, 20.0, 2.0, None, None, "CANCELED", -1.0, 7.0),
    ]
    got = {r.product_card_id: tuple(r)[2:] for r in assortment.rationalisation_list(_lines(spark, rows)).collect()}
    safety = round(1.645 * math.sqrt(50 * 2), 1)
    assert got == {1: (0.0, 6.0, safety, safety * 6), 4: (-1.0, None, 0.0, 0.0)}


def test_purchases_add_up_to_the_plan(spark):
    rows = [("A", p, day, q, 1.0, None, None, "CLOSED", None, None) for p, day, q in ((1, 400, 30.0), (2, 36, 10.0), (3, 35, 99.0), (4, 401, 9.0), (5, 90, 0.0))]
    plan = spark.createDataFrame(
        [("A", 8.0, None, dt.date(2020, 1, 1) + dt.timedelta(days=400)), ("B", 8.0, 9.0, None)],
        "category string, units_30 double, units_90 double, cutoff date",
    )
    got = {r.product_card_id: tuple(r)[2:] for r in assortment.product_purchase_list(_lines(spark, rows), plan).collect()}
    assert got == {1: (30.0, 0.75, 6.0, None), 2: (10.0, 0.25, 2.0, None)}
