"""Demand series and volatility figures over clean order lines.

Every aggregate here groups first by (keys, day) or (keys, month), which
Spark computes with a partial (map-side) aggregate before the shuffle.  A hot
category therefore sends one partial row per task and day to the shuffle, not
its lines, and the second grouping runs over a table bounded by keys x days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.functions.rounding import safe_divide
from stockpulse.session import checkpoint_root

DEFAULT_KEYS = ("category_name",)


def valid_status(
    status: str | Column = "order_status",
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
) -> Column:
    """True for demand lines: status present and not one of the excluded codes.

    The comparison is exact, so lower-case ``complete`` is a valid status.
    """
    c = F.col(status) if isinstance(status, str) else status
    return c.isNotNull() & ~c.isin(*excluded)


def valid_lines(lines: DataFrame, excluded: Sequence[str] = schema.EXCLUDED_STATUSES) -> DataFrame:
    """Clean lines whose status counts as demand."""
    return lines.where(valid_status("order_status", excluded))


def daily_demand(
    lines: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Units per series and order day over valid lines: the forecast input.

    Lines need a valid status, every key and a parsed day.  Days whose sum is
    NULL or not above 0 are dropped, and days without lines get no row (no
    zero fill).  Columns: keys, ``ds``, ``y``.  ``categories`` keeps only those
    categories; on the clustered fact table the filter reaches the Parquet
    reader and skips other categories' row groups.
    """
    keys = list(keys)
    present = F.col("order_date").isNotNull()
    if categories is not None:
        present = present & F.col("category_name").isin(*categories)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        lines.where(valid_status("order_status", excluded) & present)
        .groupBy(*keys, F.col("order_date").alias("ds"))
        .agg(F.sum("order_item_quantity").alias("y"))
        .where(F.col("y") > 0)
    )


def monthly_demand(
    lines: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
) -> DataFrame:
    """Monthly units, sales and line count per key over valid lines.

    NULL keys and the NULL month of unparsed dates stay as their own groups.
    """
    return (
        valid_lines(lines, excluded)
        .groupBy(*keys, F.trunc("order_date", "month").alias("month"))
        .agg(
            F.sum("order_item_quantity").alias("units"),
            F.sum("sales").alias("sales"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def monthly_volatility(
    lines: DataFrame,
    measure: str,
    *,
    keys: Sequence[str] = DEFAULT_KEYS,
    deviation: str = "population",
    require_date_text: bool = False,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
) -> DataFrame:
    """Mean, deviation and coefficient of variation of monthly totals per key.

    ``deviation`` is ``"population"`` or ``"sample"``; Spark's ``stddev`` is the
    sample form, so the variant is always named.  Unparsed dates form a NULL
    month that counts as a period; months without lines are not zero-filled.
    Returns keys, ``mean``, ``std`` and the unrounded ``cv``.
    """
    if deviation not in ("population", "sample"):
        raise ValueError(f"deviation must be 'population' or 'sample', not {deviation!r}")
    base = valid_lines(lines, excluded)
    if require_date_text:
        base = base.where(F.col("order_date_dateorders").isNotNull())
    monthly = base.groupBy(*keys, F.trunc("order_date", "month").alias("month")).agg(
        F.sum(measure).alias("total")
    )
    std = F.stddev_pop("total") if deviation == "population" else F.stddev_samp("total")
    return (
        monthly.groupBy(*keys)
        .agg(F.avg("total").alias("mean"), std.alias("std"))
        .withColumn("cv", safe_divide(F.col("std"), F.col("mean")))
    )


def volatility_units(lines: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Monthly-units volatility per category with the population deviation.

    Categories whose mean is not above 0 are dropped; the NULL category stays.
    Mean and deviation are rounded to 2 decimals and the CV to 4, each from
    unrounded values.
    """
    stats = monthly_volatility(lines, "order_item_quantity", keys=keys, deviation="population")
    return stats.where(F.col("mean") > 0).select(
        *keys,
        F.round("mean", 2).alias("avg_demand"),
        F.round("std", 2).alias("volatility_std"),
        F.round("cv", 4).alias("cv_score"),
    )


def volatility_sales(
    lines: DataFrame, n: int = 10, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """The ``n`` categories with the most volatile monthly sales (sample deviation).

    Lines need date text; categories with a single month (NULL deviation) or a
    mean not above 0 are dropped.  Ranked by the 4-decimal CV descending, then
    by key ascending with NULL last.
    """
    stats = monthly_volatility(
        lines, "sales", keys=keys, deviation="sample", require_date_text=True
    )
    ranked = stats.where((F.col("mean") > 0) & F.col("std").isNotNull()).select(
        *keys, F.round("cv", 4).alias("cv")
    )
    order = [F.col("cv").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return _top_n(ranked, order, n).select("rank", *keys, "cv")


def replenishment_segments(
    volatility: DataFrame, threshold: float = schema.BUFFER_CV_THRESHOLD
) -> DataFrame:
    """Label each category 'buffer stocking' (CV strictly above the threshold)
    or 'just-in-time', from ``volatility_units`` rows."""
    return volatility.select(
        "category_name",
        "cv_score",
        F.when(F.col("cv_score") > F.lit(threshold), F.lit("buffer stocking"))
        .otherwise(F.lit("just-in-time"))
        .alias("segment"),
    )


def top_categories(lines: DataFrame, n: int = 10, key: str = "category_name") -> DataFrame:
    """The ``n`` categories with the most units over all statuses, ranked.

    Lines need a category and a quantity; ties go to the smaller name.
    """
    totals = (
        lines.where(F.col(key).isNotNull() & F.col("order_item_quantity").isNotNull())
        .groupBy(key)
        .agg(F.sum("order_item_quantity").alias("total_quantity"))
    )
    order = [F.col("total_quantity").desc(), F.col(key).asc()]
    return _top_n(totals, order, n).select("rank", key, "total_quantity")


def _top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Rank the ``n`` first rows of ``order`` as 1..n.

    ``orderBy(...).limit(n)`` is planned as a top-k (TakeOrderedAndProject),
    which keeps n rows per task before one small final merge; the row number
    is then taken over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_category_daily(
    lines: DataFrame,
    n: int = 5,
    *,
    excluded: Sequence[str] = schema.EXCLUDED_STATUSES,
) -> DataFrame:
    """Daily demand of the ``n`` categories with the most units, from one pass.

    The top list counts every status while the series count valid lines only,
    so one aggregate per (category, day) carries both sums: the top ``n`` come
    from the all-status sums, and the series from the valid-status sums of the
    dated days.  That table is checkpointed, since both read it.  The top list
    (``n`` rows) is broadcast to a semi-join.
    """
    checkpoint_root(lines.sparkSession)
    qty = F.col("order_item_quantity")
    per_day = (
        lines.where(F.col("category_name").isNotNull())
        .groupBy("category_name", "order_date")
        .agg(
            F.sum(qty).alias("all_units"),
            F.sum(F.when(valid_status("order_status", excluded), qty)).alias("y"),
        )
        .checkpoint(eager=True)
    )
    totals = per_day.groupBy("category_name").agg(F.sum("all_units").alias("total_quantity")).where(
        F.col("total_quantity").isNotNull()
    )
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("category_name").asc()).limit(n).select("category_name")
    series = per_day.where(F.col("order_date").isNotNull() & (F.col("y") > 0)).select(
        "category_name", F.col("order_date").alias("ds"), "y"
    )
    return series.join(F.broadcast(top), "category_name", "left_semi")
