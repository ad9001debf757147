"""The three insight tables from one pass over the fact table.

Sales volatility, late rate by mode and sales and profit by category group
the lines differently, so computed apart they scan the fact table three
times.  ``insight_summary`` groups once by (category, month, mode) and the
status classes the three need, with additive sums; the small result is
checkpointed and each table is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.functions.rounding import safe_divide
from stockpulse.operators import demand, reliability
from stockpulse.session import checkpoint_root


def insight_summary(lines: DataFrame) -> DataFrame:
    """Additive sums per (category, month, mode, valid, complete, has date text)."""
    return lines.groupBy(
        "category_name",
        F.trunc("order_date", "month").alias("month"),
        "shipping_mode",
        demand.valid_status("order_status").alias("valid"),
        F.coalesce(F.col("order_status") == F.lit(schema.COMPLETE_STATUS), F.lit(False)).alias("complete"),
        F.col("order_date_dateorders").isNotNull().alias("has_text"),
    ).agg(
        F.sum("sales").alias("sales"),
        F.sum("order_profit_per_order").alias("profit_sum"),
        F.count("order_profit_per_order").alias("profit_n"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reliability.is_late()).alias("late"),
    )


def insight_tables(lines: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """Sales volatility (top ``n``), late rate by named mode, and sales and profit by category."""
    checkpoint_root(lines.sparkSession)
    summary = insight_summary(lines).checkpoint(eager=True)
    monthly = (
        summary.where(F.col("valid") & F.col("has_text"))
        .groupBy("category_name", "month")
        .agg(F.sum("sales").alias("total"))
    )
    stats = monthly.groupBy("category_name").agg(
        F.avg("total").alias("mean"), F.stddev_samp("total").alias("std")
    )
    ranked = stats.where((F.col("mean") > 0) & F.col("std").isNotNull()).select(
        "category_name", F.round(safe_divide(F.col("std"), F.col("mean")), 4).alias("cv")
    )
    order = [F.col("cv").desc(), F.col("category_name").asc_nulls_last()]
    volatility = demand._top_n(ranked, order, n).select("rank", "category_name", "cv")
    counts = (
        summary.where(F.col("complete") & F.col("shipping_mode").isNotNull())
        .groupBy("shipping_mode")
        .agg(F.sum("lines").alias("total_orders"), F.sum("late").alias("late_orders"))
    )
    health = (
        summary.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.sum("sales").alias("total_sales"), F.try_divide(F.sum("profit_sum"), F.sum("profit_n")).alias("avg_profit"))
    )
    return {
        "volatility_sales": volatility,
        "reliability_late_rate": reliability.late_rate_from_counts(counts),
        "inventory_health": health,
    }
