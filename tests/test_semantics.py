"""Edge cases of the KPI and policy rules on small made-up order lines."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpulse.operators import demand, margins
from stockpulse.operators import policy as policy_ops
from stockpulse.operators.cleaning import clean_order_lines

COLUMNS = [
    "order_id", "category_name", "order_date_dateorders", "order_item_quantity", "days_for_shipping_real",
    "days_for_shipment_scheduled", "order_status", "shipping_mode", "sales", "order_profit_per_order",
]

# Made-up order lines: NULL status, unparsed dates, a NULL mode, a NULL lead
# time and a NULL category, each on purpose.
EDGE = [
    (1, "A", "1/1/2018 9:00", "4", "2", "2", "COMPLETE", "Second Class", "40", "4"),
    (1, "A", "1/1/2018 9:00", "6", "4", "2", "COMPLETE", "Second Class", "60", "6"),
    (2, "A", "1/5/2018 0:00", "20", "6", "4", "PENDING", "Standard Class", "200", "-10"),
    (3, "A", "2/1/2018 13:30", "60", "4", "4", "COMPLETE", "Standard Class", "500", "20"),
    (4, "A", "2/2/2018 0:00", "100", "1", "4", "CANCELED", "Standard Class", "1000", "5"),
    (5, "A", "2/3/2018 0:00", "7", "1", "4", None, "Standard Class", "70", "5"),
    (6, "B", "1/1/2018 0:00", "5", "3", "4", "COMPLETE", None, "50", "-5"),
    (7, "B", "junk", "9", "5", "4", "COMPLETE", "Standard Class", "90", "-1"),
    (8, "C", "junk", "2", "2", "2", "PENDING", "Second Class", "20", "0"),
    (9, "D", "3/1/2018 0:00", "3", None, "2", "COMPLETE", "Second Class", "30", "3"),
    (10, None, "3/1/2018 0:00", "1", "1", "1", "SUSPECTED_FRAUD", "First Class", "10", "1"),
]


@pytest.fixture(scope="module")
def edge(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'order_id' else 'string'}" for c in COLUMNS)
    return clean_order_lines(spark.createDataFrame(EDGE, schema))


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_policy_counts_undated_line_for_lead_time_only(edge):
    rows = _by(policy_ops.inventory_policy(edge).collect(), "category_name")
    assert set(rows) == {"A", "B"}
    a, b = rows["A"], rows["B"]
    assert (a.avg_daily_demand, round(a.std_daily_demand, 4), a.avg_lead_time, round(a.std_lead_time, 4)) == (30, 26.4575, 4, 1.633)
    assert (a.safety_stock, a.cycle_stock, a.rop) == (118.6, 120.0, 238.6)
    assert (b.avg_daily_demand, b.std_daily_demand, b.avg_lead_time, round(b.std_lead_time, 4)) == (5, 0, 4, 1.4142)
    assert (b.safety_stock, b.cycle_stock, b.rop) == (11.6, 20.0, 31.6)


def test_one_scan_policy_equals_two_scan_join(edge):
    inputs = policy_ops.policy_input(edge)
    joined = policy_ops.demand_stats(inputs).join(policy_ops.lead_time_stats(inputs), "category_name")
    two = _by(policy_ops.apply_policy(joined).collect(), "category_name")
    one = _by(policy_ops.inventory_policy(edge).collect(), "category_name")
    assert set(one) == set(two)
    for k in one:
        for c in ("avg_daily_demand", "std_daily_demand", "avg_lead_time", "std_lead_time", "rop"):
            assert one[k][c] == pytest.approx(two[k][c], rel=1e-12, abs=1e-12)


def test_volatility_units_population_deviation_and_null_month(edge):
    rows = _by(demand.volatility_units(edge).collect(), "category_name")
    assert [tuple(rows[k])[1:] for k in "ABCD"] == [(45, 15, 0.3333), (7, 2, 0.2857), (2, 0, 0), (3, 0, 0)]


def test_volatility_sales_sample_deviation_drops_single_months(edge):
    rows = demand.volatility_sales(edge).collect()
    assert [(r.rank, r.category_name, r.cv) for r in rows] == [(1, "B", 0.4041), (2, "A", 0.3536)]


def test_health_and_top_categories_use_every_status(edge):
    health = {r.category_name: (r.total_sales, r.avg_profit) for r in margins.inventory_health(edge).collect()}
    assert health == {"A": (1870.0, 5.0), "B": (140.0, -3.0), "D": (30.0, 3.0), "C": (20.0, 0.0)}
    top = [(r.rank, r.category_name, r.total_quantity) for r in demand.top_categories(edge, n=10).collect()]
    assert top == [(1, "A", 197.0), (2, "B", 14.0), (3, "D", 3.0), (4, "C", 2.0)]


def test_daily_demand_drops_undated_and_invalid(edge):
    rows = sorted((r.category_name, r.ds, r.y) for r in demand.daily_demand(edge).collect())
    assert rows == [
        ("A", dt.date(2018, 1, 1), 10.0), ("A", dt.date(2018, 1, 5), 20.0), ("A", dt.date(2018, 2, 1), 60.0),
        ("B", dt.date(2018, 1, 1), 5.0), ("D", dt.date(2018, 3, 1), 3.0),
    ]


def _policy_lines(spark, rows):
    return spark.createDataFrame(rows, "category_name string, order_date date, order_item_quantity double, days_for_shipping_real double")


def test_only_lead_time_varies(spark):
    # 8 units on each of two days, delivered after 2 and 4 days: mean lead time 3, sample deviation sqrt(2).
    rows = [("Tents", dt.date(2016, 3, 1), 8.0, 2.0), ("Tents", dt.date(2016, 3, 9), 8.0, 4.0)]
    r = policy_ops.inventory_policy(_policy_lines(spark, rows), prefiltered=True).first()
    # 1.645 * sqrt(0 * 3 + 64 * 2) = 18.611...
    assert (r.safety_stock, r.cycle_stock, r.rop) == (18.6, 24.0, 42.6)


def test_lines_of_one_day_are_one_observation(spark):
    # 1 + 2 units on the only day: no deviation of demand, while lead times of 1 and 7 days still deviate.
    rows = [("Maps", dt.date(2015, 7, 4), 1.0, 1.0), ("Maps", dt.date(2015, 7, 4), 2.0, 7.0)]
    r = policy_ops.inventory_policy(_policy_lines(spark, rows), prefiltered=True).first()
    # Deviation of lead time sqrt(18); 1.645 * sqrt(9 * 18) = 20.937...
    assert (r.std_daily_demand, r.cycle_stock, r.safety_stock, r.rop) == (0.0, 12.0, 20.9, 32.9)


def test_policy_order_breaks_ties_by_name(spark):
    day = dt.date(2017, 5, 2)
    rows = [("Oars", day, 6.0, 2.0), ("Kayaks", day, 3.0, 4.0), ("Paddles", day, 1.0, 13.0)]
    got = policy_ops.inventory_policy(_policy_lines(spark, rows), prefiltered=True).orderBy(*policy_ops.policy_order()).collect()
    assert [(r.category_name, r.rop) for r in got] == [("Paddles", 13.0), ("Kayaks", 12.0), ("Oars", 12.0)]


def test_rounding_is_half_to_even_on_scaled_values(spark):
    from stockpulse.functions.rounding import round1_half_even

    vals = spark.createDataFrame([(0.25,), (0.35,), (2.45,), (-0.25,), (1.05,)], "x double")
    got = [r[0] for r in vals.select(round1_half_even(F.col("x"))).collect()]
    assert got == [0.2, 0.4, 2.4, -0.2, 1.0]


lines_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(0, 40),
        st.integers(0, 30).map(float),
        st.integers(0, 9).map(float),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(lines_strategy, st.integers(1, 7))
def test_policy_laws_and_partitioning(spark, data, parts):
    start = dt.date(2020, 1, 1)
    rows = [(c, start + dt.timedelta(days=d), q, lt) for c, d, q, lt in data]
    df = _policy_lines(spark, rows)
    one = _by(policy_ops.inventory_policy(df, prefiltered=True).collect(), "category_name")
    other = _by(policy_ops.inventory_policy(df.repartition(parts), prefiltered=True).collect(), "category_name")
    assert set(one) == set(other) == {r[0] for r in rows}
    for k, r in one.items():
        assert r.rop == pytest.approx(round(round(r.safety_stock + r.cycle_stock, 6), 1), abs=1e-9)
        assert r.rop == pytest.approx(other[k].rop, abs=1e-9)
        high = policy_ops.inventory_policy(df, prefiltered=True, z=2.326).where(F.col("category_name") == k).first()
        assert high.rop >= r.rop


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=6), st.text(max_size=6)), min_size=1, max_size=20))
def test_cleaning_keeps_every_row(spark, data):
    df = spark.createDataFrame(data, "category_name string, order_item_quantity string")
    assert clean_order_lines(df).count() == len(data)
