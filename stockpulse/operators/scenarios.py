"""What-if scenarios: the policy under other service levels and lead times.

A scenario row carries a service level, a lead-time multiplier ``m`` and an
optional list of categories.  Scenario and baseline are computed from the
same unrounded statistics, so the 95% / 1.0 setting has a delta of exactly 0::

    adj_avg_lt = avg_lead_time * m        adj_std_lt = std_lead_time * m
    safety_stock_new = r1(Z * sqrt(sd_d^2 * adj_avg_lt + mean_d^2 * adj_std_lt^2))
    cycle_stock_new  = r1(mean_d * adj_avg_lt)
    rop_new          = r1(safety_stock_new + cycle_stock_new)
    rop_delta        = r1(rop_new - rop_base)   # base: Z = 1.645, m = 1.0

Scenario rows reach the policy through equi-joins: on the category for
explicit lists, and on a part number for the full grid, whose rows are dealt
into a fixed number of parts while each policy row goes to every part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.functions.rounding import round1_half_even, safe_divide
from stockpulse.operators.policy import stock_levels

# Parts into which the rows of a scenario grid are dealt.
GRID_PARTS = 64


def z_for_service_level(level: Column, z_map: dict[str, float] = schema.Z_BY_SERVICE_LEVEL) -> Column:
    """Z value of a service-level label such as ``'95%'``; NULL for an unknown label."""
    pairs = []
    for label, z in z_map.items():
        pairs += [F.lit(label), F.lit(float(z))]
    return F.try_element_at(F.create_map(*pairs), level)


def default_selection(policy: DataFrame, n: int = 10) -> Column:
    """Array of the ``n`` highest-ROP categories (ties by name), as a scalar subquery."""
    top = policy.orderBy(F.col("rop").desc(), F.col("category_name").asc()).limit(n)
    return top.select(F.collect_list("category_name")).scalar()


def scenario_levels(z: Column, m: Column, base_z: float = schema.BASELINE_Z) -> dict[str, Column]:
    """Scenario and baseline stock levels of policy rows under (z, m), by output name."""
    avg_d, std_d = F.col("avg_daily_demand"), F.col("std_daily_demand")
    adj_avg = F.col("avg_lead_time") * m
    adj_std = F.col("std_lead_time") * m
    ss_new, cs_new, rop_new = stock_levels(avg_d, std_d, adj_avg, adj_std, z)
    ss_base, cs_base, rop_base = stock_levels(
        avg_d, std_d, F.col("avg_lead_time"), F.col("std_lead_time"), base_z
    )
    levels = {
        "adj_avg_lt": adj_avg,
        "adj_std_lt": adj_std,
        "safety_stock_new": ss_new,
        "cycle_stock_new": cs_new,
        "rop_new": rop_new,
        "safety_stock_base": ss_base,
        "cycle_stock_base": cs_base,
        "rop_base": rop_base,
        "rop_delta": round1_half_even(rop_new - rop_base),
    }
    return {name: col.alias(name) for name, col in levels.items()}


def policy_scenarios(policy: DataFrame, scenarios: DataFrame, default_n: int = 10) -> DataFrame:
    """One row per (scenario, category) with scenario, baseline and delta.

    A scenario's categories are its ``category_names`` (names missing from the
    policy are ignored); a NULL list means the ``default_n`` highest-ROP
    categories and an empty list gives no rows.
    """
    selection = scenarios.select(
        "scenario_id",
        z_for_service_level(F.col("service_level")).alias("z"),
        F.col("lead_time_multiplier").cast("double").alias("m"),
        F.explode(
            F.array_distinct(F.coalesce(F.col("category_names"), default_selection(policy, default_n)))
        ).alias("category_name"),
    )
    joined = selection.join(policy, "category_name", "inner")
    return joined.select(
        "scenario_id",
        "category_name",
        "z",
        *scenario_levels(F.col("z"), F.col("m")).values(),
    )


def scenario_totals(scenario_rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario (also those without rows): category count, summed ROPs and percent change."""
    sums = scenario_rows.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.sum("rop_new").alias("rop_new_total"),
        F.sum("rop_base").alias("rop_base_total"),
    )
    joined = scenarios.select("scenario_id").join(sums, "scenario_id", "left")
    new = F.coalesce(F.col("rop_new_total"), F.lit(0.0))
    base = F.coalesce(F.col("rop_base_total"), F.lit(0.0))
    return joined.select(
        "scenario_id",
        F.coalesce(F.col("categories"), F.lit(0)).cast("long").alias("categories"),
        new.alias("rop_new_total"),
        base.alias("rop_base_total"),
        F.round(safe_divide(F.lit(100.0) * (new - base), base), 2).alias("pct_change"),
    )


def scenario_deltas(scenario_rows: DataFrame) -> DataFrame:
    """Baseline ROP, scenario ROP and delta per (scenario, category).

    Sort with ``delta_order()`` for the change chart.
    """
    return scenario_rows.select("scenario_id", "category_name", "rop_base", "rop_new", "rop_delta")


def delta_order() -> list[Column]:
    """Presentation order: scenario, then delta descending, then category."""
    return [F.col("scenario_id").asc(), F.col("rop_delta").desc(), F.col("category_name").asc()]


def scenario_grid(policy: DataFrame, scenarios: DataFrame, label: str = "grid") -> DataFrame:
    """Every grid setting for every policy category in one job.

    The category lists of the grid rows are ignored.  A grid may have any
    number of rows; its parts are joined by as many tasks.
    """
    grid = scenarios.where(F.col("label") == F.lit(label))
    setting = F.struct(
        F.col("scenario_id").alias("scenario_id"),
        F.col("service_level").alias("service_level"),
        F.col("lead_time_multiplier").cast("double").alias("lead_time_multiplier"),
    )
    part = F.pmod(F.xxhash64("scenario_id", "service_level", "lead_time_multiplier"), F.lit(GRID_PARTS)).cast("int")
    settings = grid.select(part.alias("part"), setting.alias("s"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(GRID_PARTS - 1)))
    expanded = policy.withColumn("part", every_part).join(settings, "part")
    z = z_for_service_level(F.col("s.service_level"))
    m = F.col("s.lead_time_multiplier")
    levels = scenario_levels(z, m)
    return expanded.select(
        F.col("s.scenario_id").alias("scenario_id"),
        F.col("s.service_level").alias("service_level"),
        m.alias("lead_time_multiplier"),
        "category_name",
        levels["safety_stock_new"],
        levels["cycle_stock_new"],
        levels["rop_new"],
        levels["rop_delta"],
    )
