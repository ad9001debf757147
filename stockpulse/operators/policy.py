"""Safety stock, cycle stock and reorder point from demand and lead-time variability.

With ``d`` the units per observed day, ``L`` the lead time in days and ``r1``
rounding to one decimal, half to even (continuous-review model)::

    safety_stock = r1(Z * sqrt(sd_d^2 * mean_L + mean_d^2 * sd_L^2))
    cycle_stock  = r1(mean_d * mean_L)
    rop          = r1(safety_stock + cycle_stock)   # the sum of the rounded parts

Demand is averaged over the days that had orders: days without orders are not
filled with zero, which overstates demand for slow sellers, and a day whose
units sum to 0 still counts.  Lead time is averaged over lines, unweighted.
A line whose date did not parse counts for lead time but not for demand.

The grouping keys are a parameter, so the same code serves 50 categories or
millions of (category, product) or (market, category) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.functions.rounding import round1_half_even
from stockpulse.operators.demand import DEFAULT_KEYS, valid_status

_POOLED = ("observed_days", "avg_daily_demand", "std_daily_demand", "lines", "lead_sum", "lead_sq")

STAT_COLUMNS = ("avg_daily_demand", "std_daily_demand", "avg_lead_time", "std_lead_time")


def is_policy_line(excluded: Sequence[str] = schema.EXCLUDED_STATUSES) -> Column:
    """Valid status, and the category, quantity, actual lead time and date text all present."""
    present = ("category_name", "order_item_quantity", "days_for_shipping_real", "order_date_dateorders")
    found = valid_status("order_status", excluded)
    for column in present:
        found = found & F.col(column).isNotNull()
    return found


def policy_input(
    lines: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
) -> DataFrame:
    """Lines the policy is computed from.

    Valid status, and the category, quantity, actual lead time and date text
    all present.  The test is on the date *text*: text that does not parse
    passes and leaves a NULL ``order_date``.  Extra grouping keys are kept and
    may be NULL (a NULL market is its own group).
    """
    keys = list(keys)
    cols = keys + [c for c in ("order_date", "order_item_quantity", "days_for_shipping_real") if c not in keys]
    return lines.where(is_policy_line(excluded)).select(*cols)


def demand_stats(inputs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean and sample deviation of units per observed day, per key.

    Deviation is 0 for a single day.  Lines without a parsed day are left out.
    """
    keys = list(keys)
    daily = (
        inputs.where(F.col("order_date").isNotNull())
        .groupBy(*keys, "order_date")
        .agg(F.sum("order_item_quantity").alias("units"))
    )
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("units").alias("avg_daily_demand"),
        F.coalesce(F.stddev_samp("units"), F.lit(0.0)).alias("std_daily_demand"),
    )


def lead_time_stats(inputs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean and sample deviation of actual shipping days over lines, per key.

    Every input line counts, also those whose date did not parse; the
    deviation of a single line is 0.
    """
    return inputs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("days_for_shipping_real").alias("avg_lead_time"),
        F.coalesce(F.stddev_samp("days_for_shipping_real"), F.lit(0.0)).alias("std_lead_time"),
    )


def policy_day_parts(
    inputs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, more: Sequence[Column] = ()
) -> DataFrame:
    """Per (key, day): the day's units and the count, sum and central second
    moment of its lead times.  Lines without a parsed day form a NULL day.

    These parts merge by addition, so they can be kept as streaming state and
    updated by late lines before ``pool_policy_parts`` finishes the statistics.
    ``more`` holds further aggregates, which ride on the same pass.
    """
    lead = F.col("days_for_shipping_real")
    return inputs.groupBy(*keys, "order_date").agg(
        F.sum("order_item_quantity").alias("units"),
        F.count(lead).alias("n"),
        F.sum(lead).alias("s"),
        (F.var_pop(lead) * F.count(lead)).alias("m2"),
        *more,
    )


def pool_policy_parts(
    parts: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, more: Sequence[Column] = ()
) -> DataFrame:
    """Demand and lead-time statistics per key from ``policy_day_parts`` rows.

    Demand is over the dated parts only; lead time pools every part, using
    ``M2 = sum(m2_d) + sum(s_d^2 / n_d) - (sum s_d)^2 / N``.  Keys without a
    parsed day are dropped.  ``more`` merges the further aggregates of the parts.
    """
    keys = list(keys)
    dated_units = F.when(F.col("order_date").isNotNull(), F.col("units"))
    pooled = parts.groupBy(*keys).agg(
        F.count("order_date").alias("observed_days"),
        F.avg(dated_units).alias("avg_daily_demand"),
        F.coalesce(F.stddev_samp(dated_units), F.lit(0.0)).alias("std_daily_demand"),
        F.sum("n").alias("lines"),
        F.sum("s").alias("lead_sum"),
        (F.sum("m2") + F.sum(F.try_divide(F.col("s") * F.col("s"), F.col("n")))).alias("lead_sq"),
        *more,
    )
    n = F.col("lines").cast("double")
    m2 = F.greatest(F.col("lead_sq") - F.try_divide(F.col("lead_sum") * F.col("lead_sum"), n), F.lit(0.0))
    return pooled.where(F.col("observed_days") > 0).select(
        *keys,
        "observed_days",
        "avg_daily_demand",
        "std_daily_demand",
        "lines",
        F.try_divide(F.col("lead_sum"), n).alias("avg_lead_time"),
        F.when(n > 1, F.sqrt(m2 / (n - 1))).otherwise(F.lit(0.0)).alias("std_lead_time"),
        *[c for c in pooled.columns if c not in (*keys, *_POOLED)],
    )


def policy_stats(inputs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Demand and lead-time statistics per key from a single scan.

    The straightforward form (``demand_stats`` joined with ``lead_time_stats``)
    reads the input twice.  Here one aggregate per (key, day) carries the
    day's units together with the count, sum and central second moment of its
    lead times; a second, small aggregate per key pools them.  The NULL-day
    group feeds lead time only, and keys without a parsed day are dropped, as
    the inner join of the two-scan form would drop them.
    """
    return pool_policy_parts(policy_day_parts(inputs, keys), keys)


def stock_levels(
    avg_d: Column,
    std_d: Column,
    avg_lt: Column,
    std_lt: Column,
    z: Column | float = schema.BASELINE_Z,
) -> tuple[Column, Column, Column]:
    """(safety_stock, cycle_stock, rop) expressions, each rounded to one decimal."""
    z_col = z if isinstance(z, Column) else F.lit(float(z))
    safety = round1_half_even(
        z_col * F.sqrt(std_d * std_d * avg_lt + avg_d * avg_d * std_lt * std_lt)
    )
    cycle = round1_half_even(avg_d * avg_lt)
    rop = round1_half_even(safety + cycle)
    return safety, cycle, rop


def apply_policy(stats: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, z: float = schema.BASELINE_Z) -> DataFrame:
    """Add safety stock, cycle stock and ROP to a table of the four statistics."""
    std_lt = F.coalesce(F.col("std_lead_time"), F.lit(0.0))
    std_d = F.coalesce(F.col("std_daily_demand"), F.lit(0.0))
    safety, cycle, rop = stock_levels(F.col("avg_daily_demand"), std_d, F.col("avg_lead_time"), std_lt, z)
    return stats.select(
        *keys,
        "avg_daily_demand",
        std_d.alias("std_daily_demand"),
        "avg_lead_time",
        std_lt.alias("std_lead_time"),
        safety.alias("safety_stock"),
        cycle.alias("cycle_stock"),
        rop.alias("rop"),
    )


def inventory_policy(
    lines: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    z: float = schema.BASELINE_Z,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
    prefiltered: bool = False,
) -> DataFrame:
    """Reorder policy per key from clean lines, in one scan.

    Set ``prefiltered`` when ``lines`` are already ``policy_input`` rows (or a
    table with just a key, ``order_date``, quantity and lead time).
    """
    inputs = lines if prefiltered else policy_input(lines, keys, excluded=excluded)
    return apply_policy(policy_stats(inputs, keys), keys, z)


def policy_order(keys: Sequence[str] = DEFAULT_KEYS) -> list[Column]:
    """Presentation order of a policy: ROP descending, then keys ascending."""
    return [F.col("rop").desc()] + [F.col(k).asc_nulls_last() for k in keys]
