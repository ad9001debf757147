"""Planning decisions over a table folder: is the policy good enough, how to
answer late deliveries, what to delist and what to buy.

Each query function takes the session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB
SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import assortment, forecast, policy_backtest as backtest, responses
from stockpulse.plans.cleaned import order_lines_clean, with_clean
from stockpulse.plans.forecasting import PROCUREMENT_PLAN_SQL, published_against_actuals
from stockpulse.plans.kpis import DAILY_DEMAND_SQL
from stockpulse.plans.policy import INVENTORY_POLICY_SQL, PRODUCT_POLICY_SQL, VALID_STATUS_SQL


def policy_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the reorder point of 90 days ago covered the demand during the lead times since."""
    return backtest.policy_backtest(order_lines_clean(spark, base_dir), holdout=90)


def lead_time_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder stock saved per category by another shipping mode, or by deliveries kept as promised."""
    return responses.lead_time_responses(order_lines_clean(spark, base_dir))


def rationalisation_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that earn nothing, with the capital that their safety stock ties up."""
    return assortment.rationalisation_list(order_lines_clean(spark, base_dir))


def product_purchase_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published procurement plan per category as units to buy per product."""
    plan = forecast.dated_procurement_plan(published_against_actuals(spark, base_dir))
    return assortment.product_purchase_list(order_lines_clean(spark, base_dir), plan)


_POLICY_LINES = f"""{VALID_STATUS_SQL} AND category_name IS NOT NULL AND order_item_quantity IS NOT NULL
    AND days_for_shipping_real IS NOT NULL AND order_date_dateorders IS NOT NULL"""


def _levels_sql(avg_d: str, std_d: str, avg_l: str, std_l: str) -> tuple[str, str]:
    """Safety stock and reorder point in DuckDB SQL."""
    safety = f"round_even(1.645 * sqrt({std_d} * {std_d} * {avg_l} + {avg_d} * {avg_d} * {std_l} * {std_l}) * 10, 0) / 10"
    cycle = f"round_even({avg_d} * {avg_l} * 10, 0) / 10"
    return safety, f"round_even(({safety} + {cycle}) * 10, 0) / 10"


# The policy of 90 days ago on the lines since, in DuckDB SQL: every trial is matched with the days it lasts.
POLICY_BACKTEST_SQL = with_clean(
    f"""
, pin AS (SELECT category_name, order_date, order_item_quantity AS q, days_for_shipping_real AS lead
  FROM clean WHERE {_POLICY_LINES} AND order_date IS NOT NULL),
ends AS (SELECT max(order_date) AS last, CAST(max(order_date) - INTERVAL 90 DAY AS DATE) AS cutoff FROM pin),
seen AS (SELECT pin.* FROM pin, ends WHERE order_date <= cutoff),
daily AS (SELECT category_name, order_date, sum(q) AS units FROM seen GROUP BY ALL),
d AS (SELECT category_name, avg(units) AS ad, coalesce(stddev_samp(units), 0) AS sd FROM daily GROUP BY ALL),
l AS (SELECT category_name, avg(lead) AS al, coalesce(stddev_samp(lead), 0) AS sl FROM seen GROUP BY ALL),
p AS (SELECT category_name, {_levels_sql("ad", "sd", "al", "sl")[1]} AS rop FROM d JOIN l USING (category_name)),
t AS (SELECT row_number() OVER () AS trial, category_name, order_date, CAST(ceil(lead) AS INTEGER) AS days
  FROM pin, ends WHERE order_date > cutoff AND order_date + CAST(ceil(lead) AS INTEGER) <= last),
after AS (SELECT category_name, order_date AS day, sum(q) AS units FROM pin, ends WHERE order_date > cutoff GROUP BY ALL),
r AS (SELECT trial, t.category_name, coalesce(sum(units), 0) AS demand FROM t LEFT JOIN after a
  ON a.category_name = t.category_name AND a.day > t.order_date AND a.day <= t.order_date + days GROUP BY ALL)
SELECT p.category_name, CAST(rop AS DOUBLE) AS rop, count(demand) AS trials, count(*) FILTER (WHERE demand <= rop) AS covered,
       CASE WHEN count(demand) > 0 THEN 100.0 * count(*) FILTER (WHERE demand <= rop) / count(demand) END AS service_pct
FROM p LEFT JOIN r USING (category_name) GROUP BY ALL"""
)

# Reorder points with the lead times of one mode, or with those that were promised, in DuckDB SQL.
LEAD_TIME_RESPONSES_SQL = f"""
WITH pol AS ({INVENTORY_POLICY_SQL}),
lines AS ({with_clean(f"SELECT * FROM clean WHERE {_POLICY_LINES}")}),
a AS (
  SELECT category_name, 'shift' AS response, shipping_mode, days_for_shipping_real AS lead
  FROM lines WHERE shipping_mode IS NOT NULL
  UNION ALL
  SELECT category_name, 'renegotiate', NULL, days_for_shipment_scheduled
  FROM lines WHERE days_for_shipment_scheduled IS NOT NULL
), s AS (
  SELECT category_name, response, shipping_mode, count(*) AS lines, avg(lead) AS al, coalesce(stddev_samp(lead), 0) AS sl
  FROM a GROUP BY ALL
), r AS (
  SELECT s.*, pol.rop AS now, {_levels_sql("avg_daily_demand", "std_daily_demand", "al", "sl")[0]} AS ss,
         {_levels_sql("avg_daily_demand", "std_daily_demand", "al", "sl")[1]} AS new
  FROM s JOIN pol USING (category_name)
)
SELECT category_name, response, shipping_mode, lines, al AS avg_lead_time, sl AS std_lead_time,
       CAST(ss AS DOUBLE) AS safety_stock, CAST(new AS DOUBLE) AS rop, CAST(round(now - new, 1) AS DOUBLE) AS rop_saving
FROM r"""

# Products without profit and the capital in their safety stock, in DuckDB SQL.
RATIONALISATION_LIST_SQL = f"""
WITH pol AS ({PRODUCT_POLICY_SQL}),
m AS ({with_clean('''
  SELECT category_name, product_card_id, avg(order_item_product_price) AS unit_price,
         CAST(sum(CAST(order_profit_per_order AS DECIMAL(38, 8))) AS DOUBLE) / count(order_profit_per_order) AS avg_profit
  FROM clean GROUP BY ALL''')})
SELECT category_name, product_card_id, avg_profit, unit_price, safety_stock,
       CASE WHEN safety_stock = 0 THEN 0 ELSE safety_stock * unit_price END AS tied_capital
FROM pol JOIN m USING (category_name, product_card_id) WHERE avg_profit <= 0"""

# The procurement plan shared out by what each product sold in the year before the cutoff, in DuckDB SQL.
PRODUCT_PURCHASE_LIST_SQL = f"""
WITH plan AS ({PROCUREMENT_PLAN_SQL}),
cut AS (SELECT category_name, max(ds) AS cutoff FROM ({DAILY_DEMAND_SQL}) GROUP BY ALL),
lines AS ({with_clean(f"SELECT * FROM clean WHERE {VALID_STATUS_SQL} AND order_item_quantity IS NOT NULL")}),
sold AS (
  SELECT category_name, product_card_id, sum(order_item_quantity) AS sold, any_value(units_30) AS u30, any_value(units_90) AS u90
  FROM lines JOIN cut USING (category_name) JOIN plan ON category = category_name
  WHERE order_date <= cutoff AND order_date > cutoff - 365 GROUP BY ALL HAVING sum(order_item_quantity) > 0
), shares AS (SELECT *, sold / sum(sold) OVER (PARTITION BY category_name) AS share FROM sold)
SELECT category_name, product_card_id, sold, share, share * u30 AS units_30, share * u90 AS units_90 FROM shares"""
