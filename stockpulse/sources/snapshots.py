"""Published snapshots: saved policies and saved demand forecasts.

A snapshot table holds several publications.  Selecting the latest one uses
a scalar subquery (``max(published_on)``), which Spark evaluates once and
inlines as a literal filter, so the rows never pass through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse import schema


def load_published_policy(
    snapshot: DataFrame,
    published_on: str | dt.date | None = None,
    category: str | None = None,
) -> DataFrame:
    """One publication of a saved policy, in the eight policy columns.

    ``published_on`` defaults to the latest publication in the table;
    ``category`` selects one category by exact text.  Older publications lack
    ``std_lead_time``: a missing column or a NULL value becomes 0.  An
    unknown day or category gives no rows.
    """
    if published_on is None:
        day = snapshot.select(F.max("published_on")).scalar()
    else:
        day = F.lit(published_on).cast("date")
    rows = snapshot.where(F.col("published_on") == day)
    if category is not None:
        rows = rows.where(F.col("category_name") == F.lit(category))
    std_lt = (
        F.coalesce(F.col("std_lead_time").cast("double"), F.lit(0.0))
        if "std_lead_time" in snapshot.columns
        else F.lit(0.0)
    )
    cols = []
    for name in schema.POLICY_COLUMNS:
        if name == "std_lead_time":
            cols.append(std_lt.alias(name))
        elif name == "category_name":
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return rows.select(*cols)


def load_forecast(snapshot: DataFrame, category: str | None = None) -> DataFrame:
    """A saved forecast ``(category, ds, yhat, yhat_lower, yhat_upper)``.

    ``ds`` is read as a date, whatever type the file stored it as.
    """
    rows = snapshot if category is None else snapshot.where(F.col("category") == F.lit(category))
    return rows.select(
        "category",
        F.to_date("ds").alias("ds"),
        F.col("yhat").cast("double").alias("yhat"),
        F.col("yhat_lower").cast("double").alias("yhat_lower"),
        F.col("yhat_upper").cast("double").alias("yhat_upper"),
    )
