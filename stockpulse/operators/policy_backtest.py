"""Testing the reorder policy on orders that it has not seen.

The policy is computed from the lines up to a cutoff.  Every later line is a
trial: had its order emptied the stock to the reorder point, would that have
covered what customers ordered until the next delivery?  The demand of a trial
is the difference of two running totals, read at the line's day and at the day
its delivery arrived, so no line is matched with a range of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.rounding import safe_divide
from stockpulse.operators.demand import DEFAULT_KEYS
from stockpulse.operators.policy import apply_policy, policy_input, pool_policy_parts
from stockpulse.session import checkpoint_root


def trial_parts(lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Dated policy lines by key, day and whole days of lead time: units, lines, and sum and squares of lead times.

    Everything the test needs follows from this table, which is bounded by
    the calendar and not by the lines.
    """
    lead = F.col("days_for_shipping_real")
    dated = policy_input(lines, keys).where(F.col("order_date").isNotNull())
    for key in keys:
        dated = dated.where(F.col(key).isNotNull())
    return dated.groupBy(*keys, "order_date", F.ceil(lead).cast("int").alias("lead_days")).agg(
        F.sum("order_item_quantity").alias("units"),
        F.count(F.lit(1)).alias("n"),
        F.sum(lead).alias("s"),
        F.sum(lead * lead).alias("q"),
    )


def policy_backtest(lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, *, holdout: int = 90) -> DataFrame:
    """How often the reorder point at the cutoff covered the demand during the lead time that followed.

    The cutoff lies ``holdout`` days before the latest order day of all keys.
    Lines after it are trials if their lead time, in whole days rounded up,
    ends by that latest day.  Returns one row per key with a policy: ``rop``,
    ``trials``, ``covered`` and ``service_pct``, NULL without trials.  Lines
    without a key or a day are left out.
    """
    checkpoint_root(lines.sparkSession)
    keys = list(keys)
    parts = trial_parts(lines, keys).checkpoint(eager=True)
    last = parts.agg(F.max("order_date")).first()[0]
    cutoff = F.date_sub(F.lit(last).cast("date"), holdout)

    by_day = parts.groupBy(*keys, "order_date").agg(
        F.sum("units").alias("units"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        (F.sum("q") - F.sum("s") * F.sum("s") / F.sum("n")).alias("m2"),
    )
    policy = apply_policy(pool_policy_parts(by_day.where(F.col("order_date") <= cutoff), keys), keys).select(*keys, "rop")

    later = by_day.where(F.col("order_date") > cutoff).select(*keys, F.col("order_date").alias("day"), "units")
    days = later.select(*keys).distinct().select(*keys, F.explode(F.sequence(cutoff, F.lit(last).cast("date"))).alias("day"))
    so_far = F.sum(F.coalesce("units", F.lit(0.0))).over(Window.partitionBy(*keys).orderBy("day"))
    totals = days.join(later, [*keys, "day"], "left").select(*keys, "day", so_far.alias("total"))

    trials = (
        parts.where(F.col("order_date") > cutoff)
        .select(*keys, F.col("order_date").alias("day"), F.date_add("order_date", F.col("lead_days")).alias("arrival"), "n")
        .where(F.col("arrival") <= F.lit(last))
        .join(totals, [*keys, "day"])
        .join(totals.select(*keys, F.col("day").alias("arrival"), F.col("total").alias("total_then")), [*keys, "arrival"])
    )
    demand = F.round(F.col("total_then") - F.col("total"), 6)  # quantities may have decimals, whose sums are inexact
    results = (
        trials.join(policy, keys)
        .groupBy(*keys)
        .agg(F.sum("n").alias("trials"), F.sum(F.when(demand <= F.col("rop"), F.col("n")).otherwise(0)).alias("covered"))
    )
    return policy.join(results, keys, "left").select(
        *keys,
        "rop",
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
        F.coalesce("covered", F.lit(0)).cast("long").alias("covered"),
        safe_divide(F.lit(100.0) * F.col("covered"), F.col("trials")).alias("service_pct"),
    )
