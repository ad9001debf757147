"""Decisions per product: what to delist, and how a category's purchases spread over its products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.demand import valid_lines
from stockpulse.operators.policy import apply_policy, is_policy_line, policy_day_parts, pool_policy_parts
from stockpulse.session import checkpoint_root

PRODUCT_KEYS = ("category_name", "product_card_id")

#: Money is added up as decimals, so that profits and losses that cancel out give exactly 0.
MONEY = "decimal(38, 8)"


def _sum_and_count(column: str) -> list[Column]:
    return [F.sum(F.col(column).cast(MONEY)).alias(f"{column}_sum"), F.count(column).alias(f"{column}_count")]


def _merged(column: str) -> list[Column]:
    return [F.sum(f"{column}_{part}").alias(f"{column}_{part}") for part in ("sum", "count")]


def _mean(column: str) -> Column:
    count = F.col(f"{column}_count")
    return F.when(count > 0, F.col(f"{column}_sum").cast("double") / count)


def rationalisation_list(lines: DataFrame) -> DataFrame:
    """Products that earn nothing on average, with the capital that their safety stock ties up.

    Profit and price are means over all of a product's lines, whatever their
    status; the policy counts valid lines only.  One pass over the lines
    serves both: lines that the policy ignores are kept without their day,
    quantity and lead time.  Products without a policy or without any profit
    are left out; without a price the capital is NULL, or 0 if there is no
    safety stock.
    """
    counts = is_policy_line()
    masked = [F.when(counts, F.col(c)).alias(c) for c in ("order_date", "order_item_quantity", "days_for_shipping_real")]
    money = ("order_profit_per_order", "order_item_product_price")
    rows = lines.where(F.col("category_name").isNotNull()).select(*PRODUCT_KEYS, *masked, *money)
    parts = policy_day_parts(rows, PRODUCT_KEYS, more=[c for m in money for c in _sum_and_count(m)])
    stats = pool_policy_parts(parts, PRODUCT_KEYS, more=[c for m in money for c in _merged(m)])
    profit, price = (_mean(m) for m in money)
    policy = apply_policy(stats.select("*", profit.alias("avg_profit"), price.alias("unit_price")), (*PRODUCT_KEYS, "avg_profit", "unit_price"))
    tied = F.when(F.col("safety_stock") == 0, F.lit(0.0)).otherwise(F.col("safety_stock") * F.col("unit_price"))
    return policy.where("avg_profit <= 0").select(*PRODUCT_KEYS, "avg_profit", "unit_price", "safety_stock", tied.alias("tied_capital"))


def product_purchase_list(lines: DataFrame, plan: DataFrame, lookback: int = 365) -> DataFrame:
    """Split each category's planned purchases over its products by what they sold lately.

    ``plan`` has a row per ``category`` with ``units_30``, ``units_90`` and
    ``cutoff``, its last day of demand; categories without one are left out.
    Sales count over the ``lookback`` days that end with the cutoff.  Lines are
    reduced to one row per product and day before they meet the plan, so a
    category with most of the sales does not hold up one task.
    """
    checkpoint_root(lines.sparkSession)
    daily = (
        valid_lines(lines)
        .where("category_name IS NOT NULL AND order_date IS NOT NULL AND order_item_quantity IS NOT NULL")
        .groupBy(*PRODUCT_KEYS, "order_date")
        .agg(F.sum("order_item_quantity").alias("units"))
    )
    plan = plan.where("cutoff IS NOT NULL").withColumnRenamed("category", "category_name")
    recent = (F.col("order_date") <= F.col("cutoff")) & (F.col("order_date") > F.date_sub("cutoff", lookback))
    sold = (
        daily.join(plan.select("category_name", "cutoff"), "category_name")
        .where(recent)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("units").alias("sold"))
        .where("sold > 0")
        .checkpoint(eager=True)
    )
    totals = sold.groupBy("category_name").agg(F.sum("sold").alias("all_sold")).join(plan, "category_name")
    share = F.col("sold") / F.col("all_sold")
    return sold.join(totals, "category_name").select(
        *PRODUCT_KEYS,
        "sold",
        share.alias("share"),
        (share * F.col("units_30")).alias("units_30"),
        (share * F.col("units_90")).alias("units_90"),
    )
