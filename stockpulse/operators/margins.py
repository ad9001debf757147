"""Sales, profit and margin per category over every line, whatever its status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.rounding import safe_divide
from stockpulse.operators.ranking import exact_median
from stockpulse.session import checkpoint_root


def category_totals(lines: DataFrame, key: str = "category_name") -> DataFrame:
    """One aggregate per non-NULL category with everything the margin views need.

    ``total_sales`` ignores NULL sales; ``avg_profit`` is over lines with a
    profit; the margin sums only use lines where both are present.
    """
    both = F.col("sales").isNotNull() & F.col("order_profit_per_order").isNotNull()
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum("sales").alias("total_sales"),
            F.avg("order_profit_per_order").alias("avg_profit"),
            F.sum(F.when(both, F.col("order_profit_per_order"))).alias("margin_profit"),
            F.sum(F.when(both, F.col("sales"))).alias("margin_sales"),
        )
    )


def inventory_health(lines: DataFrame, key: str = "category_name") -> DataFrame:
    """Total sales and mean line profit per category, unrounded."""
    return category_totals(lines, key).select(key, "total_sales", "avg_profit")


def margin_quadrants(lines: DataFrame, key: str = "category_name") -> DataFrame:
    """Sales-by-margin quadrant per category and a flag for mean profit at or below 0."""
    return quadrants_from_totals(category_totals(lines, key), key)


def quadrants_from_totals(category_sums: DataFrame, key: str = "category_name") -> DataFrame:
    """Quadrants from ``category_totals`` rows.

    The cutoffs are the medians over categories of total sales and of margin,
    NULLs ignored.  They are counted out over the checkpointed table of totals,
    so the key may also be the product.  High means strictly above the cutoff.
    """
    checkpoint_root(category_sums.sparkSession)
    totals = category_sums.select(
        key,
        "total_sales",
        safe_divide(F.col("margin_profit"), F.col("margin_sales")).alias("margin"),
        "avg_profit",
    ).checkpoint(eager=True)
    sales_cut, margin_cut = (F.lit(exact_median(totals, c)).cast("double") for c in ("total_sales", "margin"))
    high_sales = F.coalesce(F.col("total_sales") > sales_cut, F.lit(False))
    high_margin = F.coalesce(F.col("margin") > margin_cut, F.lit(False))
    quadrant = (
        F.when(high_sales & high_margin, F.lit("core"))
        .when(high_sales, F.lit("volume trap"))
        .when(high_margin, F.lit("niche"))
        .otherwise(F.lit("rationalise"))
    )
    return totals.select(
        key,
        "total_sales",
        "margin",
        quadrant.alias("quadrant"),
        (F.col("avg_profit") <= 0).alias("loss_flag"),
    )
