"""Two responses to unreliable deliveries, by the reorder stock each would save.

A category can be moved to another shipping mode (``shift``), or its suppliers
can be held to the lead times they promise (``renegotiate``).  Demand stays as
it is; only the lead times in the reorder policy change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.rounding import round1_half_even
from stockpulse.operators.policy import policy_input, stock_levels

_DAY, _MODE, _ALL = "day", "mode", "all"


def _moments(prefix: str) -> tuple[Column, Column]:
    """Mean and sample deviation (0 for a single value) from the count, sum and sum of squares named ``prefix``."""
    n, s, q = (F.col(f"{prefix}_{c}") for c in "nsq")
    spread = F.greatest(q - s * s / n, F.lit(0.0))
    return s / n, F.when(n > 1, F.sqrt(spread / (n - 1))).otherwise(F.lit(0.0))


def lead_time_responses(lines: DataFrame) -> DataFrame:
    """Reorder points per category under either response, from one pass over the lines.

    ``shift`` has a row per category and shipping mode, with the lead times of
    that mode.  ``renegotiate`` has a row per category, with the promised lead
    times where there are any.  ``rop_saving`` is the present reorder point
    less the new one, negative if stock would rise.

    Counts, sums and squares add up, so one aggregate with grouping sets gives
    the daily demand, the lead times per mode and those of the whole category.
    """
    real, promised, units = "days_for_shipping_real", "days_for_shipment_scheduled", "order_item_quantity"
    columns = ("category_name", "shipping_mode", promised, "order_status", "order_date_dateorders")
    inputs = policy_input(lines.select(*columns, "order_date", units, real), ("category_name", "shipping_mode", promised))
    sums = [F.sum(units).alias("units")]
    for prefix, days in (("real", F.col(real)), ("promised", F.col(promised))):
        sums += [F.count(days).alias(f"{prefix}_n"), F.sum(days).alias(f"{prefix}_s"), F.sum(days * days).alias(f"{prefix}_q")]
    category, day, mode = (F.col(c) for c in ("category_name", "order_date", "shipping_mode"))
    sets = inputs.groupingSets([[category, day], [category, mode], [category]], category, day, mode).agg(
        F.when(F.grouping("order_date") == 0, _DAY).when(F.grouping("shipping_mode") == 0, _MODE).otherwise(_ALL).alias("level"),
        *sums,
    )

    whole = Window.partitionBy("category_name")  # a row per order day, mode and one in all
    daily = F.when((F.col("level") == _DAY) & F.col("order_date").isNotNull(), F.col("units"))
    average, deviation = _moments("real")
    of_all = F.col("level") == _ALL
    known = sets.select(
        "*",
        F.avg(daily).over(whole).alias("avg_demand"),
        F.coalesce(F.stddev_samp(daily).over(whole), F.lit(0.0)).alias("std_demand"),
        F.max(F.when(of_all, average)).over(whole).alias("avg_now"),
        F.max(F.when(of_all, deviation)).over(whole).alias("std_now"),
    ).where(F.col("avg_demand").isNotNull())

    shift = F.col("level") == _MODE
    moments = [F.when(shift, r).otherwise(p) for r, p in zip(_moments("real"), _moments("promised"), strict=True)]
    answers = known.where((shift & F.col("shipping_mode").isNotNull()) | (of_all & (F.col("promised_n") > 0))).select(
        "category_name",
        F.when(shift, "shift").otherwise("renegotiate").alias("response"),
        "shipping_mode",
        F.when(shift, F.col("real_n")).otherwise(F.col("promised_n")).alias("lines"),
        moments[0].alias("avg_lead_time"),
        moments[1].alias("std_lead_time"),
        "avg_demand",
        "std_demand",
        "avg_now",
        "std_now",
    )
    demand = F.col("avg_demand"), F.col("std_demand")
    now = stock_levels(*demand, F.col("avg_now"), F.col("std_now"))[2]
    safety, _, rop = stock_levels(*demand, F.col("avg_lead_time"), F.col("std_lead_time"))
    return answers.select(
        *answers.columns[:6], safety.alias("safety_stock"), rop.alias("rop"), round1_half_even(now - rop).alias("rop_saving")
    )
