import datetime as dt

from stockpulse.operators import demand
from stockpulse.plans.cleaned import order_lines_clean
from stockpulse.sources.tables import run_sql

DAILY_FOR_ONE_CATEGORY = """
SELECT order_date AS ds, sum(order_item_quantity) AS y
FROM {fact}
WHERE category_name = :category AND order_status IS NOT NULL
  AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD') AND order_date IS NOT NULL
GROUP BY order_date HAVING sum(order_item_quantity) > 0
"""


def test_parameterised_query_matches_operator(spark, sf0001):
    fact = order_lines_clean(spark, sf0001)
    got = run_sql(spark, DAILY_FOR_ONE_CATEGORY, {"category": "Yoga Mats"}, fact=fact)
    want = demand.daily_demand(fact, categories=["Yoga Mats"]).select("ds", "y")
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, want.collect()))
    assert rows and isinstance(rows[0][0], dt.date)


def test_parameter_is_bound_not_pasted(spark, sf0001):
    fact = order_lines_clean(spark, sf0001)
    hostile = "x' OR '1'='1"  # made-up input that would widen a pasted filter
    assert run_sql(spark, DAILY_FOR_ONE_CATEGORY, {"category": hostile}, fact=fact).count() == 0
