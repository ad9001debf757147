"""One planning row per category, joining the KPI and policy views.

``category_scorecard`` reads the fact table once: a single aggregate per
(category, order day) carries, as conditional sums, everything the health,
margin, volatility and policy figures need, and each figure is then derived
from that small table.  ``category_scorecard_composed`` builds the same rows
from the individual operators and serves as its check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.operators import demand, margins
from stockpulse.operators import policy as policy_ops
from stockpulse.session import checkpoint_root


def category_day_summary(lines: DataFrame) -> DataFrame:
    """Per (category, order day): the additive parts of every scorecard figure.

    All statuses feed sales and profit; valid statuses feed monthly units;
    policy-input lines feed the policy's day parts.  Lines with an unparsed
    day form the NULL day of their category.
    """
    both = F.col("sales").isNotNull() & F.col("order_profit_per_order").isNotNull()
    valid = demand.valid_status("order_status")
    pin = (
        valid
        & F.col("order_item_quantity").isNotNull()
        & F.col("days_for_shipping_real").isNotNull()
        & F.col("order_date_dateorders").isNotNull()
    )
    lead = F.when(pin, F.col("days_for_shipping_real"))
    return (
        lines.where(F.col("category_name").isNotNull())
        .groupBy("category_name", "order_date")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum("order_profit_per_order").alias("profit_sum"),
            F.count("order_profit_per_order").alias("profit_n"),
            F.sum(F.when(both, F.col("order_profit_per_order"))).alias("margin_profit"),
            F.sum(F.when(both, F.col("sales"))).alias("margin_sales"),
            F.sum(F.when(valid, F.col("order_item_quantity"))).alias("valid_units"),
            F.count_if(valid).alias("valid_lines"),
            F.sum(F.when(pin, F.col("order_item_quantity"))).alias("units"),
            F.count(lead).alias("n"),
            F.sum(lead).alias("s"),
            (F.var_pop(lead) * F.count(lead)).alias("m2"),
        )
    )


def category_scorecard(lines: DataFrame, threshold: float = schema.BUFFER_CV_THRESHOLD) -> DataFrame:
    """Volatility, segment, sales and margin, quadrant, ROP and risk per category, in one scan.

    Rows are the non-NULL categories with lines (all statuses); a figure a
    category has no input for is NULL.  The day summary (categories x days,
    whatever the number of lines) is checkpointed to the session's shared
    checkpoint folder, so the four figures read it instead of scanning the
    fact table four times; Catalyst would otherwise prune a differently
    shaped aggregate into each branch.
    """
    checkpoint_root(lines.sparkSession)
    days = category_day_summary(lines).checkpoint(eager=True)
    totals = days.groupBy("category_name").agg(
        F.sum("sales").alias("total_sales"),
        F.try_divide(F.sum("profit_sum"), F.sum("profit_n")).alias("avg_profit"),
        F.sum("margin_profit").alias("margin_profit"),
        F.sum("margin_sales").alias("margin_sales"),
    )
    quadrants = margins.quadrants_from_totals(totals).select("category_name", "quadrant", "loss_flag")
    monthly = (
        days.where(F.col("valid_lines") > 0)
        .groupBy("category_name", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("valid_units").alias("total"))
    )
    volatility = (
        monthly.groupBy("category_name")
        .agg(F.avg("total").alias("mean"), F.stddev_pop("total").alias("std"))
        .where(F.col("mean") > 0)
        .select("category_name", F.round(F.try_divide(F.col("std"), F.col("mean")), 4).alias("cv_score"))
    )
    segments = demand.replenishment_segments(volatility, threshold)
    parts = days.where(F.col("n") > 0).select("category_name", "order_date", "units", "n", "s", "m2")
    policy = policy_ops.apply_policy(policy_ops.pool_policy_parts(parts)).select(
        "category_name", "rop", (F.col("safety_stock") > F.col("cycle_stock")).alias("high_risk")
    )
    return (
        totals.select("category_name", "total_sales", "avg_profit")
        .join(segments, "category_name", "left")
        .join(quadrants, "category_name", "left")
        .join(policy, "category_name", "left")
        .select(*SCORECARD_COLUMNS)
    )


SCORECARD_COLUMNS = (
    "category_name", "cv_score", "segment", "total_sales", "avg_profit", "quadrant", "loss_flag", "rop", "high_risk",
)


def category_scorecard_composed(lines: DataFrame, threshold: float = schema.BUFFER_CV_THRESHOLD) -> DataFrame:
    """Volatility, segment, sales and margin, quadrant, ROP and risk per category.

    Rows are the non-NULL categories of the health view (all statuses); a
    component without a row for a category leaves NULLs.
    """
    segments = demand.replenishment_segments(demand.volatility_units(lines), threshold).where(
        F.col("category_name").isNotNull()
    )
    totals = margins.category_totals(lines)
    quadrants = margins.quadrants_from_totals(totals)
    health = totals.select("category_name", "total_sales", "avg_profit")
    policy = policy_ops.inventory_policy(lines).select(
        "category_name", "rop", (F.col("safety_stock") > F.col("cycle_stock")).alias("high_risk")
    )
    return (
        health.join(segments, "category_name", "left")
        .join(quadrants.select("category_name", "quadrant", "loss_flag"), "category_name", "left")
        .join(policy, "category_name", "left")
        .select(
            "category_name",
            "cv_score",
            "segment",
            "total_sales",
            "avg_profit",
            "quadrant",
            "loss_flag",
            "rop",
            "high_risk",
        )
    )
