"""Scenario queries: saved what-if scenarios, their totals and deltas, and the
full service-level by lead-time grid.

Each query function takes the session and the folder holding the tables and
returns a lazy DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import scenarios as ops
from stockpulse.plans.kpis import rounded_sql
from stockpulse.plans.policy import INVENTORY_POLICY_SQL, inventory_policy
from stockpulse.sources.tables import read_table


def policy_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved scenario against the 95% baseline, per selected category."""
    return ops.policy_scenarios(inventory_policy(spark, base_dir), read_table(spark, base_dir, "planning_scenarios"))


def scenario_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed scenario and baseline reorder points and percent change per scenario."""
    scenarios = read_table(spark, base_dir, "planning_scenarios")
    rows = ops.policy_scenarios(inventory_policy(spark, base_dir), scenarios)
    return ops.scenario_totals(rows, scenarios)


def scenario_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline and scenario reorder points and their difference, in chart order."""
    return ops.scenario_deltas(policy_scenarios(spark, base_dir)).orderBy(*ops.delta_order())


def scenario_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every grid setting for every category in one job."""
    return ops.scenario_grid(inventory_policy(spark, base_dir), read_table(spark, base_dir, "planning_scenarios"))


def _levels_sql(z: str, m: str) -> str:
    avg_l = f"(avg_lead_time * {m})"
    std_l = f"(std_lead_time * {m})"
    ss = f"round_even({z} * sqrt(std_daily_demand * std_daily_demand * {avg_l} + avg_daily_demand * avg_daily_demand * {std_l} * {std_l}) * 10, 0) / 10"
    cs = f"round_even(avg_daily_demand * {avg_l} * 10, 0) / 10"
    ss_b = "round_even(1.645 * sqrt(std_daily_demand * std_daily_demand * avg_lead_time + avg_daily_demand * avg_daily_demand * std_lead_time * std_lead_time) * 10, 0) / 10"
    cs_b = "round_even(avg_daily_demand * avg_lead_time * 10, 0) / 10"
    return f"""{avg_l} AS adj_avg_lt, {std_l} AS adj_std_lt,
       CAST({ss} AS DOUBLE) AS safety_stock_new, CAST({cs} AS DOUBLE) AS cycle_stock_new,
       CAST({ss_b} AS DOUBLE) AS safety_stock_base, CAST({cs_b} AS DOUBLE) AS cycle_stock_base"""


_Z_SQL = "CAST(CASE service_level WHEN '90%' THEN 1.282 WHEN '95%' THEN 1.645 WHEN '99%' THEN 2.326 END AS DOUBLE)"

# Saved scenarios against the baseline in DuckDB SQL.
POLICY_SCENARIOS_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL}),
top AS (
  SELECT list(category_name) AS names
  FROM (SELECT category_name FROM p ORDER BY rop DESC, category_name LIMIT 10)
), sel AS (
  SELECT scenario_id, {_Z_SQL} AS z, CAST(lead_time_multiplier AS DOUBLE) AS m,
         unnest(list_distinct(coalesce(category_names, top.names))) AS category_name
  FROM planning_scenarios, top
), lv AS (
  SELECT scenario_id, category_name, z, {_levels_sql('z', 'm')}
  FROM sel JOIN p USING (category_name)
), r AS (
  SELECT *, CAST(round_even((safety_stock_new + cycle_stock_new) * 10, 0) / 10 AS DOUBLE) AS rop_new,
         CAST(round_even((safety_stock_base + cycle_stock_base) * 10, 0) / 10 AS DOUBLE) AS rop_base
  FROM lv
)
SELECT scenario_id, category_name, z, adj_avg_lt, adj_std_lt, safety_stock_new, cycle_stock_new, rop_new,
       safety_stock_base, cycle_stock_base, rop_base,
       CAST(round_even((rop_new - rop_base) * 10, 0) / 10 AS DOUBLE) AS rop_delta
FROM r"""

# Per-scenario totals in DuckDB SQL.
SCENARIO_TOTALS_SQL = f"""
WITH r AS ({POLICY_SCENARIOS_SQL}),
t AS (
  SELECT s.scenario_id, count(r.scenario_id) AS categories,
         coalesce(sum(r.rop_new), 0) AS rop_new_total, coalesce(sum(r.rop_base), 0) AS rop_base_total
  FROM planning_scenarios s LEFT JOIN r USING (scenario_id) GROUP BY s.scenario_id
)
SELECT scenario_id, categories, CAST(rop_new_total AS DOUBLE) AS rop_new_total,
       CAST(rop_base_total AS DOUBLE) AS rop_base_total,
       CASE WHEN rop_base_total <> 0 THEN {rounded_sql('100.0 * (rop_new_total - rop_base_total) / rop_base_total', 2)} END
         AS pct_change
FROM t"""

# Scenario deltas in DuckDB SQL.
SCENARIO_DELTAS_SQL = f"""
WITH r AS ({POLICY_SCENARIOS_SQL})
SELECT scenario_id, category_name, rop_base, rop_new, rop_delta FROM r
ORDER BY scenario_id, rop_delta DESC, category_name"""

# The full grid in DuckDB SQL.
SCENARIO_GRID_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL}),
g AS (
  SELECT scenario_id, service_level, CAST(lead_time_multiplier AS DOUBLE) AS m, {_Z_SQL} AS z
  FROM planning_scenarios WHERE label = 'grid'
), lv AS (
  SELECT scenario_id, service_level, m, category_name, {_levels_sql('z', 'm')} FROM g, p
), r AS (
  SELECT *, CAST(round_even((safety_stock_new + cycle_stock_new) * 10, 0) / 10 AS DOUBLE) AS rop_new,
         CAST(round_even((safety_stock_base + cycle_stock_base) * 10, 0) / 10 AS DOUBLE) AS rop_base
  FROM lv
)
SELECT scenario_id, service_level, m AS lead_time_multiplier, category_name,
       safety_stock_new, cycle_stock_new, rop_new,
       CAST(round_even((rop_new - rop_base) * 10, 0) / 10 AS DOUBLE) AS rop_delta
FROM r"""
