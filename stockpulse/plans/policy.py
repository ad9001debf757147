"""Policy queries over a table folder: reorder policy per category, product and
market, its views, and drift against the published policy.

Each query function takes the session and the folder holding the tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import policy as ops
from stockpulse.operators import policy_views as views
from stockpulse.plans.cleaned import order_lines_clean, with_clean
from stockpulse.session import run_folder
from stockpulse.sources import files
from stockpulse.sources.snapshots import load_published_policy
from stockpulse.sources.tables import read_table


def policy_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines the reorder policy is computed from."""
    return ops.policy_input(order_lines_clean(spark, base_dir))


def demand_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of daily units per category over observed days."""
    return ops.demand_stats(ops.policy_input(order_lines_clean(spark, base_dir)))


def lead_time_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample deviation of actual shipping days per category over lines."""
    return ops.lead_time_stats(ops.policy_input(order_lines_clean(spark, base_dir)))


def inventory_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safety stock, cycle stock and reorder point per category at Z = 1.645."""
    return ops.inventory_policy(order_lines_clean(spark, base_dir))


def product_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder policy per (category, product)."""
    return ops.inventory_policy(order_lines_clean(spark, base_dir), keys=("category_name", "product_card_id"))


def market_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder policy per (market, category) for regional warehouses."""
    return ops.inventory_policy(order_lines_clean(spark, base_dir), keys=("market", "category_name"))


def top_reorder_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten categories with the highest reorder point."""
    return views.top_reorder_points(inventory_policy(spark, base_dir), n=10)


def high_risk_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories whose safety stock exceeds their cycle stock."""
    return views.high_risk_flags(inventory_policy(spark, base_dir))


def policy_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The policy view with the default search (all categories, by ROP)."""
    return views.policy_search(inventory_policy(spark, base_dir), pattern="", sort_by="rop")


def policy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the policy view with the default (empty) search."""
    return views.policy_summary(inventory_policy(spark, base_dir), pattern="")


def export_policy_view(policy: DataFrame, path: str, pattern: str = "", sort_by: str = "rop") -> DataFrame:
    """Write the searched and ranked policy view as a labelled UTF-8 CSV; returns the view."""
    view = views.policy_search(policy, pattern=pattern, sort_by=sort_by)
    files.write_policy_view_csv(view, path)
    return view


def policy_view_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the policy view (all categories, by ROP) as a labelled UTF-8 CSV and read it back.

    One row per category in view order; columns carry the display labels and
    the values are the unrounded policy figures as written.
    """
    path = run_folder(spark, "published/policy_view_csv")
    export_policy_view(inventory_policy(spark, base_dir), path)
    return spark.read.options(**files.CSV_OPTIONS).csv(path)


def policy_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest published policy, lead-time deviation filled with 0."""
    return load_published_policy(read_table(spark, base_dir, "policy_snapshot"))


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories of the latest published policy by the days of demand their reorder point covers."""
    return views.stock_cover_days(load_published_policy(read_table(spark, base_dir, "policy_snapshot")))


def policy_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh policy against the latest published one: new, retired and changed."""
    published = load_published_policy(read_table(spark, base_dir, "policy_snapshot"))
    return views.policy_drift(inventory_policy(spark, base_dir), published)


VALID_STATUS_SQL = "order_status IS NOT NULL AND order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')"


def policy_sql(keys: list[str], table: str) -> str:
    """The reorder policy per ``keys`` of the clean lines in ``table``, in DuckDB SQL (two scans and a join)."""
    k = ", ".join(keys)
    on = " AND ".join(f"d.{c} IS NOT DISTINCT FROM l.{c}" for c in keys)
    dk = ", ".join(f"d.{c}" for c in keys)
    return f"""
WITH pin AS (
  SELECT {k}, order_date, order_item_quantity, days_for_shipping_real FROM {table}
  WHERE {VALID_STATUS_SQL} AND category_name IS NOT NULL AND order_item_quantity IS NOT NULL
    AND days_for_shipping_real IS NOT NULL AND order_date_dateorders IS NOT NULL
), daily AS (
  SELECT {k}, order_date, sum(order_item_quantity) AS units FROM pin
  WHERE order_date IS NOT NULL GROUP BY ALL
), d AS (
  SELECT {k}, avg(units) AS avg_d, coalesce(stddev_samp(units), 0) AS std_d FROM daily GROUP BY ALL
), l AS (
  SELECT {k}, avg(days_for_shipping_real) AS avg_l,
         coalesce(stddev_samp(days_for_shipping_real), 0) AS std_l FROM pin GROUP BY ALL
), s AS (
  SELECT {dk}, avg_d, std_d, avg_l, std_l,
         round_even(1.645 * sqrt(std_d * std_d * avg_l + avg_d * avg_d * std_l * std_l) * 10, 0) / 10 AS ss,
         round_even(avg_d * avg_l * 10, 0) / 10 AS cs
  FROM d JOIN l ON {on}
)
SELECT {k}, avg_d AS avg_daily_demand, std_d AS std_daily_demand, avg_l AS avg_lead_time,
       std_l AS std_lead_time, CAST(ss AS DOUBLE) AS safety_stock, CAST(cs AS DOUBLE) AS cycle_stock,
       CAST(round_even((ss + cs) * 10, 0) / 10 AS DOUBLE) AS rop
FROM s"""


def _policy_sql(keys: list[str]) -> str:
    return with_clean(f"SELECT * FROM ({policy_sql(keys, 'clean')})")


# Policy-input lines in DuckDB SQL.
POLICY_INPUT_SQL = with_clean(
    f"""
SELECT category_name, order_date, order_item_quantity, days_for_shipping_real FROM clean
WHERE {VALID_STATUS_SQL} AND category_name IS NOT NULL AND order_item_quantity IS NOT NULL
  AND days_for_shipping_real IS NOT NULL AND order_date_dateorders IS NOT NULL"""
)

# Daily-demand statistics per category in DuckDB SQL.
DEMAND_STATS_SQL = f"""
WITH pin AS ({POLICY_INPUT_SQL}),
daily AS (
  SELECT category_name, order_date, sum(order_item_quantity) AS units FROM pin
  WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT category_name, count(*) AS observed_days, avg(units) AS avg_daily_demand,
       coalesce(stddev_samp(units), 0) AS std_daily_demand
FROM daily GROUP BY ALL"""

# Lead-time statistics per category in DuckDB SQL.
LEAD_TIME_STATS_SQL = f"""
WITH pin AS ({POLICY_INPUT_SQL})
SELECT category_name, count(*) AS lines, avg(days_for_shipping_real) AS avg_lead_time,
       coalesce(stddev_samp(days_for_shipping_real), 0) AS std_lead_time
FROM pin GROUP BY ALL"""

# The reorder policy per category in DuckDB SQL (two scans and a join).
INVENTORY_POLICY_SQL = _policy_sql(["category_name"])

# The reorder policy per (category, product) in DuckDB SQL.
PRODUCT_POLICY_SQL = _policy_sql(["category_name", "product_card_id"])

# The reorder policy per (market, category) in DuckDB SQL.
MARKET_POLICY_SQL = _policy_sql(["market", "category_name"])

# The ten highest reorder points in DuckDB SQL.
TOP_REORDER_POINTS_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL})
SELECT CAST(row_number() OVER (ORDER BY rop DESC, category_name) AS INTEGER) AS rank,
       category_name, cycle_stock, safety_stock, rop
FROM p ORDER BY rop DESC, category_name LIMIT 10"""

# High-risk flags in DuckDB SQL.
HIGH_RISK_FLAGS_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL})
SELECT category_name, safety_stock, cycle_stock, safety_stock > cycle_stock AS high_risk FROM p"""

# The policy view with an empty search, ranked by ROP, in DuckDB SQL.
POLICY_SEARCH_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL})
SELECT CAST(row_number() OVER (ORDER BY rop DESC, category_name) AS INTEGER) AS rank,
       category_name, avg_daily_demand, std_daily_demand, avg_lead_time, std_lead_time,
       safety_stock, cycle_stock, rop
FROM p"""

# Headline figures of the policy view in DuckDB SQL.
POLICY_SUMMARY_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL})
SELECT count(*) AS categories_shown, count(*) AS categories_total,
       count(*) FILTER (WHERE safety_stock > cycle_stock) AS high_risk_count,
       max(rop) AS max_rop, arg_min(category_name, (-rop, category_name)) AS max_rop_category
FROM p"""

# The latest published policy in DuckDB SQL.
POLICY_SNAPSHOT_LOAD_SQL = """
SELECT category_name, avg_daily_demand, std_daily_demand, avg_lead_time,
       coalesce(std_lead_time, 0) AS std_lead_time, safety_stock, cycle_stock, rop
FROM policy_snapshot
WHERE published_on = (SELECT max(published_on) FROM policy_snapshot)"""

# Drift of the fresh policy against the latest publication in DuckDB SQL.
POLICY_DRIFT_SQL = f"""
WITH cur AS ({INVENTORY_POLICY_SQL}),
pub AS ({POLICY_SNAPSHOT_LOAD_SQL})
SELECT coalesce(pub.category_name, cur.category_name) AS category_name,
       pub.rop AS rop_published, cur.rop AS rop_current,
       round(cur.rop - pub.rop, 1) AS rop_change,
       CASE WHEN pub.rop <> 0 THEN round(100 * round(cur.rop - pub.rop, 1) / pub.rop, 2) END AS pct_change,
       CASE WHEN pub.category_name IS NULL THEN 'new'
            WHEN cur.category_name IS NULL THEN 'retired' ELSE 'both' END AS state
FROM pub FULL OUTER JOIN cur ON pub.category_name = cur.category_name"""

# Days of demand covered by the latest published policy, in DuckDB SQL.
STOCK_COVER_DAYS_SQL = """
WITH p AS (
  SELECT category_name, rop, avg_daily_demand,
         CASE WHEN avg_daily_demand > 0 THEN rop / avg_daily_demand END AS cover_days
  FROM policy_snapshot WHERE published_on = (SELECT max(published_on) FROM policy_snapshot))
SELECT *, CAST(row_number() OVER (ORDER BY cover_days NULLS LAST, category_name) AS INTEGER) AS exposure_rank FROM p"""
