"""Views over a computed policy: top reorder points, risk flags, search,
headline figures and drift against a published policy.

A policy has one row per key: some fifty categories, or millions of products.
No operator gathers a whole policy in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.functions.rounding import safe_divide
from stockpulse.operators.demand import DEFAULT_KEYS
from stockpulse.operators.ranking import ranked


def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1."""
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_reorder_points(policy: DataFrame, n: int = 10, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The ``n`` rows with the highest ROP (ties by key), split into cycle and safety stock."""
    order = [F.col("rop").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return _top(policy, order, n).select("rank", *keys, "cycle_stock", "safety_stock", "rop")


def stock_cover_days(policy: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Days of average demand that each reorder point covers, the fewest first; NULL without demand."""
    demand = F.col("avg_daily_demand")
    covered = policy.select(*keys, "rop", "avg_daily_demand", F.when(demand > 0, F.col("rop") / demand).alias("cover_days"))
    order = [F.col("cover_days").asc_nulls_last(), *(F.col(k).asc_nulls_last() for k in keys)]
    return ranked(covered, order).withColumnRenamed("rank", "exposure_rank")


def high_risk(policy: DataFrame) -> Column:
    """Safety stock strictly above cycle stock, on the rounded values."""
    return F.col("safety_stock") > F.col("cycle_stock")


def high_risk_flags(policy: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Flag keys whose safety stock exceeds their cycle stock; equal is not high risk."""
    return policy.select(*keys, "safety_stock", "cycle_stock", high_risk(policy).alias("high_risk"))


def category_matches(pattern: str, column: str = "category_name") -> Column:
    """Case-insensitive regex match anywhere in the column (Unicode case folding).

    An empty pattern matches every row, NULL included.  A malformed pattern
    raises when the plan runs.
    """
    if pattern == "":
        return F.lit(True)
    return F.col(column).rlike("(?iu)" + pattern)


def policy_search(
    policy: DataFrame,
    pattern: str = "",
    sort_by: str = "rop",
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Filter the policy by a case-insensitive pattern on the category and rank it.

    ``sort_by`` is ``rop``, ``safety_stock``, ``avg_daily_demand`` or
    ``avg_lead_time`` (descending) or ``category_name`` (ascending); ties go to
    the smaller name.
    """
    if sort_by not in schema.POLICY_SORT_COLUMNS:
        raise ValueError(f"sort_by must be one of {schema.POLICY_SORT_COLUMNS}, not {sort_by!r}")
    _check_pattern(policy.sparkSession, pattern)
    tie = [F.col(k).asc_nulls_last() for k in keys]
    order = tie if sort_by == "category_name" else [F.col(sort_by).desc()] + tie
    matching = policy.where(category_matches(pattern))
    return ranked(matching, order).select("rank", *keys, *schema.POLICY_COLUMNS[1:])


def _check_pattern(spark, pattern: str) -> None:
    """Fail early with ``ValueError`` when Spark's (Java) regex engine rejects ``pattern``.

    The pattern is compiled once against a single literal row, so the search
    itself never fails half way through a job.
    """
    if pattern == "":
        return
    try:
        spark.range(1).select(F.lit("").rlike("(?iu)" + pattern)).collect()
    except Exception as exc:
        raise ValueError(f"malformed search pattern {pattern!r}: {str(exc).splitlines()[0]}") from exc


def policy_summary(policy: DataFrame, pattern: str = "") -> DataFrame:
    """Headline figures of the policy view, in one aggregate.

    The shown count follows the search pattern; the high-risk count and the
    highest ROP (smallest name on a tie) are over all categories.  With no
    policy rows the counts are 0 and the rest NULL.
    """
    _check_pattern(policy.sparkSession, pattern)
    return policy.agg(
        F.count_if(category_matches(pattern)).alias("categories_shown"),
        F.count(F.lit(1)).alias("categories_total"),
        F.count_if(high_risk(policy)).alias("high_risk_count"),
        F.max("rop").alias("max_rop"),
        F.min_by("category_name", F.struct((-F.col("rop")).alias("r"), F.col("category_name").alias("c"))).alias(
            "max_rop_category"
        ),
    )


def policy_drift(current: DataFrame, published: DataFrame) -> DataFrame:
    """Compare a fresh policy with a published one per category.

    Full match on the exact category text: 'both', 'new' (current only) or
    'retired' (published only), with the ROP change rounded to one decimal and
    the percent change to two.
    """
    pub = published.select("category_name", F.col("rop").alias("rop_published"), F.lit(True).alias("in_published"))
    cur = current.select("category_name", F.col("rop").alias("rop_current"), F.lit(True).alias("in_current"))
    joined = pub.join(cur, "category_name", "full_outer")
    change = F.round(F.col("rop_current") - F.col("rop_published"), 1)
    return joined.select(
        "category_name",
        "rop_published",
        "rop_current",
        change.alias("rop_change"),
        F.round(safe_divide(F.lit(100.0) * change, F.col("rop_published")), 2).alias("pct_change"),
        F.when(F.col("in_published").isNull(), F.lit("new"))
        .when(F.col("in_current").isNull(), F.lit("retired"))
        .otherwise(F.lit("both"))
        .alias("state"),
    )
