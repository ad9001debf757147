"""Forecast queries: series profiles and calendars, the fitted demand forecast
and its components, and views of the published forecast against actuals.

Each query function takes the session and the folder holding the tables and
returns a lazy DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables wherever the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import demand as demand_ops
from stockpulse.operators import forecast as ops
from stockpulse.plans.cleaned import order_lines_clean
from stockpulse.plans.kpis import DAILY_DEMAND_SQL, rounded_sql
from stockpulse.sources.snapshots import load_forecast, load_published_policy
from stockpulse.sources.tables import read_table

PRODUCT_KEYS = ("category_name", "product_card_id")


def _daily(spark: SparkSession, base_dir: str, keys=ops.DEFAULT_KEYS) -> DataFrame:
    return demand_ops.daily_demand(order_lines_clean(spark, base_dir), keys)


def top_series(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Daily demand of the ``n`` categories with the most units, from one pass over the lines."""
    return demand_ops.top_category_daily(order_lines_clean(spark, base_dir), n=n)


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed days, first and last day, span and forecast gates per series."""
    return ops.series_profile(_daily(spark, base_dir))


def forecast_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed days plus 90 days after each series' last day."""
    return ops.forecast_calendar(_daily(spark, base_dir), horizon=90)


def weekday_baseline_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday-mean baseline forecast with 1.96-deviation bounds."""
    return ops.weekday_baseline_forecast(_daily(spark, base_dir), horizon=90)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend-plus-seasonality forecast of every eligible category series."""
    return ops.demand_forecast(_daily(spark, base_dir))


def forecast_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly and yearly profile of every fitted category series."""
    return ops.forecast_components(ops.fit_series(_daily(spark, base_dir)))


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of every (category, product) series with at least 60 days."""
    fitted = ops.fit_series(_daily(spark, base_dir, PRODUCT_KEYS), PRODUCT_KEYS)
    return fitted.select(*PRODUCT_KEYS, "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of refits at 90, 180 and 270 days before the end of each top-5 series."""
    return ops.backtest(top_series(spark, base_dir, n=5))


def published_against_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published forecast next to actual daily demand, with each category's last day of demand."""
    snapshot = load_forecast(read_table(spark, base_dir, "forecast_snapshot"))
    return ops.forecast_vs_actuals(snapshot, _daily(spark, base_dir))


def forecast_vs_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published forecast next to actual daily demand, future rows marked."""
    return published_against_actuals(spark, base_dir).drop("cutoff")


def forecast_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean forecast and upper bound over the next 30 and all future days."""
    return ops.forecast_summary(published_against_actuals(spark, base_dir))


def peak_risk_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The future day with the highest upper bound per category."""
    return ops.peak_risk_day(published_against_actuals(spark, base_dir))


def procurement_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units to procure over the next 30 and 90 days per category."""
    return ops.procurement_plan(published_against_actuals(spark, base_dir))


def forecast_policy_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published forecast's upper bound over one lead time against the latest published reorder point."""
    policy = load_published_policy(read_table(spark, base_dir, "policy_snapshot"))
    return ops.forecast_policy_gap(published_against_actuals(spark, base_dir), policy)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error, bias and coverage of the published forecast on days with actuals."""
    return ops.forecast_accuracy(published_against_actuals(spark, base_dir))


# Series profile per category in DuckDB SQL.
SERIES_PROFILE_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL})
SELECT category_name, count(*) AS days, min(ds) AS first_day, max(ds) AS last_day,
       CAST(date_diff('day', min(ds), max(ds)) AS INTEGER) AS span_days,
       count(*) >= 60 AS eligible, date_diff('day', min(ds), max(ds)) >= 365 AS yearly
FROM d GROUP BY ALL"""

# Forecast calendar per category in DuckDB SQL.
FORECAST_CALENDAR_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL}),
l AS (SELECT category_name, max(ds) AS last_day FROM d GROUP BY ALL)
SELECT category_name, ds, false AS is_future FROM d
UNION ALL
SELECT category_name, CAST(last_day + CAST(i AS INTEGER) AS DATE) AS ds, true AS is_future
FROM l, range(1, 91) r(i)"""

# Weekday-mean baseline forecast in DuckDB SQL.
WEEKDAY_BASELINE_FORECAST_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL}),
cal AS ({FORECAST_CALENDAR_SQL}),
p AS (
  SELECT category_name, isodow(ds) AS wd, avg(y) AS mean, coalesce(stddev_samp(y), 0) AS sd
  FROM d GROUP BY ALL
)
SELECT cal.category_name, cal.ds, {rounded_sql('mean', 4)} AS yhat,
       {rounded_sql('mean - 1.96 * sd', 4)} AS yhat_lower, {rounded_sql('mean + 1.96 * sd', 4)} AS yhat_upper
FROM cal JOIN p ON cal.category_name = p.category_name AND isodow(cal.ds) = p.wd"""

_LINED_UP_SQL = f"""
WITH d AS ({DAILY_DEMAND_SQL}),
c AS (SELECT category_name, max(ds) AS cutoff FROM d GROUP BY ALL),
f AS (SELECT category, CAST(ds AS DATE) AS ds, yhat, yhat_lower, yhat_upper FROM forecast_snapshot)
SELECT f.category, f.ds, d.y, f.yhat, f.yhat_lower, f.yhat_upper,
       coalesce(f.ds > c.cutoff, true) AS is_future, c.cutoff
FROM f LEFT JOIN d ON f.category = d.category_name AND f.ds = d.ds
LEFT JOIN c ON f.category = c.category_name"""

# The published forecast next to actual demand in DuckDB SQL.
FORECAST_VS_ACTUALS_SQL = f"""
SELECT category, ds, y, yhat, yhat_lower, yhat_upper, is_future FROM ({_LINED_UP_SQL})"""

# Forecast summary per category in DuckDB SQL.
FORECAST_SUMMARY_SQL = f"""
WITH fut AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY ds) AS nth FROM ({_LINED_UP_SQL}) WHERE is_future
)
SELECT category, count(*) AS future_days,
       avg(yhat) FILTER (WHERE nth <= 30) AS avg_yhat_30, avg(yhat_upper) FILTER (WHERE nth <= 30) AS avg_upper_30,
       avg(yhat) AS avg_yhat_all, avg(yhat_upper) AS avg_upper_all
FROM fut GROUP BY ALL"""

# Peak stock-out risk day per category in DuckDB SQL.
PEAK_RISK_DAY_SQL = f"""
WITH fut AS (SELECT * FROM ({_LINED_UP_SQL}) WHERE is_future)
SELECT category, arg_min(ds, (-yhat_upper, ds)) AS peak_ds, max(yhat_upper) AS peak_upper,
       arg_min(yhat, (-yhat_upper, ds)) AS peak_yhat
FROM fut GROUP BY ALL"""

# Procurement plan per category in DuckDB SQL.
_PLANNED_SQL = f"""SELECT *,
       date_diff('day', coalesce(cutoff, CAST(min(ds) OVER (PARTITION BY category) - INTERVAL 1 DAY AS DATE)), ds) AS ahead
FROM ({_LINED_UP_SQL}) WHERE is_future"""

PROCUREMENT_PLAN_SQL = f"""
WITH fut AS ({_PLANNED_SQL})
SELECT category, sum(yhat_upper) FILTER (WHERE ahead <= 30) AS units_30,
       sum(yhat_upper) FILTER (WHERE ahead <= 90) AS units_90
FROM fut GROUP BY ALL"""

# The forecast's upper bound over one lead time against the published reorder point, in DuckDB SQL.
FORECAST_POLICY_GAP_SQL = f"""
WITH fut AS ({_PLANNED_SQL}),
f AS (SELECT category, avg(yhat_upper) FILTER (WHERE ahead <= 90) AS avg_upper_90 FROM fut GROUP BY ALL),
p AS (SELECT * FROM policy_snapshot WHERE published_on = (SELECT max(published_on) FROM policy_snapshot))
SELECT category, avg_upper_90, avg_upper_90 * avg_lead_time AS upper_lead_time, rop,
       avg_upper_90 * avg_lead_time - rop AS gap, avg_upper_90 * avg_lead_time > rop AS exceeds
FROM f LEFT JOIN p ON category = category_name"""

# Accuracy of the published forecast in DuckDB SQL.
FORECAST_ACCURACY_SQL = f"""
WITH s AS (SELECT * FROM ({_LINED_UP_SQL}) WHERE y IS NOT NULL)
SELECT category, count(*) AS days, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(yhat - y) AS bias,
       100.0 * avg(CASE WHEN yhat_lower <= y AND y <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage_pct
FROM s GROUP BY ALL"""
