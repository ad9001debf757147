"""Demand forecasting for many series in one Spark job, and the views that
read a forecast: calendar, profile, components, actuals, summaries, accuracy.

Spark reduces the order lines to one row per series and day first, so a
series handed to Python is bounded by its calendar (a few thousand rows at
most) whatever the size of the fact table.  ``groupBy(keys).applyInPandas``
then fits each series in a Python worker with Arrow batches in and out; all
other steps are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse import schema
from stockpulse.functions import trend_model

# Ship the per-series fit by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(trend_model)

DEFAULT_KEYS = ("category_name",)

# Model settings: changepoint flexibility, weekly and yearly seasonality, no
# daily term, 95% interval measured on refits at earlier cutoffs.
MODEL_OPTIONS = {
    "changepoint_prior": 0.1,
    "n_changepoints": 25,
    "changepoint_range": 0.8,
    "weekly_order": 3,
    "yearly_order": 10,
    "yearly_min_span": schema.MIN_YEARLY_SPAN_DAYS,
    "seasonality_prior": 10.0,
    "interval_width": 0.95,
    "refits": 3,
    "refit_window": 90,
}


def series_profile(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    min_days: int = schema.MIN_FORECAST_DAYS,
    yearly_span: int = schema.MIN_YEARLY_SPAN_DAYS,
) -> DataFrame:
    """Per series: observed days, first and last day, span and the two gates.

    ``eligible`` (at least ``min_days`` rows) decides whether a series is
    forecast; short series are skipped and reported here instead of failing.
    ``yearly`` (span of at least ``yearly_span`` days) decides the yearly term.
    """
    prof = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("ds").alias("first_day"),
        F.max("ds").alias("last_day"),
    )
    span = F.datediff("last_day", "first_day")
    return prof.select(
        *keys,
        "days",
        "first_day",
        "last_day",
        span.cast("int").alias("span_days"),
        (F.col("days") >= min_days).alias("eligible"),
        (span >= yearly_span).alias("yearly"),
    )


def forecast_calendar(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    horizon: int = schema.FORECAST_HORIZON_DAYS,
) -> DataFrame:
    """Observed days of each series plus ``horizon`` consecutive days after its own last day.

    Gaps in the history are not filled; a one-day series still gets its
    future days.
    """
    history = daily.select(*keys, "ds", F.lit(False).alias("is_future"))
    last = daily.groupBy(*keys).agg(F.max("ds").alias("last_day"))
    future = last.select(
        *keys,
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return history.unionByName(future)


def weekday_of(ds: Column | str) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    c = F.col(ds) if isinstance(ds, str) else ds
    return (F.weekday(c) + 1).cast("int")


def weekday_baseline_forecast(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    horizon: int = schema.FORECAST_HORIZON_DAYS,
    z: float = 1.96,
) -> DataFrame:
    """Each calendar day's weekday mean, with bounds of ``z`` sample deviations.

    Only calendar days whose weekday was observed in the series get a row;
    the deviation of a single observation is 0.  Values are rounded to 4
    decimals.

    One aggregate per series carries its last day, its observed days (bounded
    by the calendar) and the seven weekday means and deviations, so the
    calendar and the profile come from a single pass over the daily rows.
    """
    keys = list(keys)
    wd = weekday_of("ds")
    aggs = [F.max("ds").alias("last_day"), F.collect_list("ds").alias("observed")]
    for k in range(1, 8):
        y_k = F.when(wd == k, F.col("y"))
        aggs += [F.avg(y_k).alias(f"mean_{k}"), F.coalesce(F.stddev_samp(y_k), F.lit(0.0)).alias(f"sd_{k}")]
    per_series = daily.groupBy(*keys).agg(*aggs)

    def day(d: Column, future: bool) -> Column:
        return F.struct(d.alias("ds"), F.lit(future).alias("is_future"))

    history = F.transform("observed", lambda d: day(d, False))
    future = F.transform(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon)), lambda d: day(d, True))
    cal = per_series.select(
        *keys,
        F.array(*[F.col(f"mean_{k}") for k in range(1, 8)]).alias("means"),
        F.array(*[F.col(f"sd_{k}") for k in range(1, 8)]).alias("sds"),
        F.explode(F.concat(history, future)).alias("c"),
    )
    slot = weekday_of("c.ds")
    mean = F.element_at("means", slot)
    sd = F.element_at("sds", slot)
    return cal.where(mean.isNotNull()).select(
        *keys,
        F.col("c.ds").alias("ds"),
        F.round(mean, 4).alias("yhat"),
        F.round(mean - F.lit(z) * sd, 4).alias("yhat_lower"),
        F.round(mean + F.lit(z) * sd, 4).alias("yhat_upper"),
    )


def _forecast_schema(keys: Sequence[str], key_types: dict[str, T.DataType]) -> T.StructType:
    fields = [T.StructField(k, key_types[k], True) for k in keys]
    fields += [
        T.StructField("ds", T.DateType(), True),
        T.StructField("yhat", T.DoubleType(), True),
        T.StructField("yhat_lower", T.DoubleType(), True),
        T.StructField("yhat_upper", T.DoubleType(), True),
        T.StructField("trend", T.DoubleType(), True),
        T.StructField("weekly", T.DoubleType(), True),
        T.StructField("yearly", T.DoubleType(), True),
        T.StructField("yearly_fitted", T.BooleanType(), True),
        T.StructField("is_future", T.BooleanType(), True),
    ]
    return T.StructType(fields)


def fit_series(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    horizon: int = schema.FORECAST_HORIZON_DAYS,
    min_days: int = schema.MIN_FORECAST_DAYS,
    options: dict | None = None,
    cutoff_column: str | None = None,
) -> DataFrame:
    """Fit every series of ``daily`` (keys, ``ds``, ``y``) and forecast it.

    Returns the observed days and the ``horizon`` days after each series' own
    last day, with the components, ``yearly_fitted`` and ``is_future``.
    Series with fewer than ``min_days`` rows give no rows.  With
    ``cutoff_column`` (a date column constant per group, which must be among
    the keys) the future starts after that date instead.
    """
    keys = list(keys)
    opts = dict(MODEL_OPTIONS if options is None else options)
    key_types = {f.name: f.dataType for f in daily.schema.fields}
    out_schema = _forecast_schema(keys, key_types)
    frame = trend_model.forecast_frame

    def per_series(pdf):
        return frame(pdf, keys, horizon, min_days, opts, cutoff_column)

    # Drop short series before Python sees them.  The count is a window over
    # the same keys the grouped map needs, so both share one shuffle.
    days = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    eligible = daily.select(*keys, "ds", "y").withColumn("_days", days).where(F.col("_days") >= min_days)
    return eligible.drop("_days").groupBy(*keys).applyInPandas(per_series, out_schema)


FORECAST_COLUMNS = ("ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly")


def demand_forecast(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, **kwargs) -> DataFrame:
    """Forecast every eligible series: fitted history plus the future, with components."""
    return fit_series(daily, keys, **kwargs).select(*keys, *FORECAST_COLUMNS)


def forecast_components(fitted: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Weekly profile (1 = Monday .. 7 = Sunday) and yearly profile (day of year)
    per fitted series, as rows ``(keys, component, period, value)``.

    ``fitted`` is the output of ``fit_series``; series without yearly
    seasonality give no yearly rows.
    """
    keys = list(keys)

    def entry(name: str, period: Column, value: str) -> Column:
        return F.struct(F.lit(name).alias("component"), period.alias("period"), F.col(value).alias("value"))

    entries = F.array(
        entry("weekly", weekday_of("ds"), "weekly"),
        entry("yearly", F.dayofyear("ds").cast("int"), "yearly"),
    )
    kept = F.filter(entries, lambda e: (e["component"] == F.lit("weekly")) | F.col("yearly_fitted"))
    # One pass over the fitted rows: each row feeds its weekday and day of year.
    return (
        fitted.select(*keys, F.inline(kept))
        .groupBy(*keys, "component", "period")
        .agg(F.avg("value").alias("value"))
    )


def forecast_vs_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Line up a saved forecast ``(category, ds, ...)`` with actual daily demand.

    ``y`` is the actual of the same category and day; ``is_future`` marks days
    after the category's last actual day, and every day of a category without
    actuals.  The future upper bound is the procurement plan.
    """
    actual = daily.select(F.col("category_name").alias("category"), "ds", "y")
    cutoff = daily.groupBy(F.col("category_name").alias("category")).agg(F.max("ds").alias("cutoff"))
    joined = forecast.join(actual, ["category", "ds"], "left").join(cutoff, "category", "left")
    is_future = F.coalesce(F.col("ds") > F.col("cutoff"), F.lit(True))
    return joined.select(
        "category", "ds", "y", "yhat", "yhat_lower", "yhat_upper", is_future.alias("is_future"), "cutoff"
    )


def future_rows(lined_up: DataFrame) -> DataFrame:
    """Future rows of ``forecast_vs_actuals`` output, with days past the cutoff."""
    return lined_up.where("is_future").withColumn(
        "days_ahead", F.when(F.col("cutoff").isNotNull(), F.datediff("ds", "cutoff"))
    )


def forecast_summary(lined_up: DataFrame, short: int = schema.SHORT_HORIZON_DAYS) -> DataFrame:
    """Mean forecast and mean upper bound over the first ``short`` future days and over all.

    The first ``short`` future rows are taken by date rank, so a category
    without actuals (whose whole forecast is future) also gets its first days.
    """
    fut = future_rows(lined_up)
    nth = F.row_number().over(Window.partitionBy("category").orderBy("ds"))
    fut = fut.withColumn("nth", nth)
    early = F.col("nth") <= short
    return fut.groupBy("category").agg(
        F.count(F.lit(1)).alias("future_days"),
        F.avg(F.when(early, F.col("yhat"))).alias("avg_yhat_30"),
        F.avg(F.when(early, F.col("yhat_upper"))).alias("avg_upper_30"),
        F.avg("yhat").alias("avg_yhat_all"),
        F.avg("yhat_upper").alias("avg_upper_all"),
    )


def peak_risk_day(lined_up: DataFrame) -> DataFrame:
    """Future day with the highest upper bound per category, the earliest on a tie."""
    fut = future_rows(lined_up)
    best = F.struct((-F.col("yhat_upper")).alias("u"), F.col("ds").alias("d"))
    return fut.groupBy("category").agg(
        F.min_by("ds", best).alias("peak_ds"),
        F.max("yhat_upper").alias("peak_upper"),
        F.min_by("yhat", best).alias("peak_yhat"),
    )


def planned_rows(lined_up: DataFrame) -> DataFrame:
    """Future rows with ``days_ahead``; without actuals, days count from the day before the first forecast row."""
    first = F.min("ds").over(Window.partitionBy("category"))
    return lined_up.where("is_future").withColumn(
        "days_ahead", F.datediff("ds", F.coalesce("cutoff", F.date_sub(first, 1)))
    )


def forecast_policy_gap(lined_up: DataFrame, policy: DataFrame, days: int = 90) -> DataFrame:
    """Per forecast category, the forecast's upper bound over one lead time against the published reorder point.

    The mean daily upper bound of the next ``days`` days is multiplied by the
    published mean lead time, since a reorder point covers the demand of one
    lead time.  Without a published policy the comparison is NULL.
    """
    bound = F.avg(F.when(F.col("days_ahead") <= days, F.col("yhat_upper")))
    published = policy.select(F.col("category_name").alias("category"), "avg_lead_time", "rop")
    over_lead_time = F.col("avg_upper_90") * F.col("avg_lead_time")
    return (
        planned_rows(lined_up)
        .groupBy("category")
        .agg(bound.alias("avg_upper_90"))
        .join(published, "category", "left")
        .select(
            "category",
            "avg_upper_90",
            over_lead_time.alias("upper_lead_time"),
            "rop",
            (over_lead_time - F.col("rop")).alias("gap"),
            (over_lead_time > F.col("rop")).alias("exceeds"),
        )
    )


def dated_procurement_plan(lined_up: DataFrame, short: int = schema.SHORT_HORIZON_DAYS, long: int = 90) -> DataFrame:
    """The procurement plan with each category's ``cutoff``, NULL without actuals."""
    fut = planned_rows(lined_up)
    ahead = F.col("days_ahead")
    return fut.groupBy("category").agg(
        F.sum(F.when(ahead <= short, F.col("yhat_upper"))).alias("units_30"),
        F.sum(F.when(ahead <= long, F.col("yhat_upper"))).alias("units_90"),
        F.max("cutoff").alias("cutoff"),
    )


def procurement_plan(lined_up: DataFrame, short: int = schema.SHORT_HORIZON_DAYS, long: int = 90) -> DataFrame:
    """Units to procure per category: summed upper bounds within 30 and 90 days of the cutoff."""
    return dated_procurement_plan(lined_up, short, long).drop("cutoff")


def forecast_accuracy(lined_up: DataFrame) -> DataFrame:
    """Error, bias and interval coverage per category on days with actuals."""
    scored = lined_up.where(F.col("y").isNotNull())
    err = F.col("y") - F.col("yhat")
    inside = (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(-err).alias("bias"),
        (F.lit(100.0) * F.avg(inside.cast("double"))).alias("coverage_pct"),
    )


def backtest(
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    *,
    offsets: Sequence[int] = (90, 180, 270),
    window: int = schema.SHORT_HORIZON_DAYS,
    min_days: int = schema.MIN_FORECAST_DAYS,
    options: dict | None = None,
) -> DataFrame:
    """Refit each series at past cutoffs and score the next ``window`` days.

    Cutoffs lie ``offsets`` days before each series' last day.  The training
    rows of a (series, cutoff) pair are its days up to the cutoff.  Scored are
    the days with actuals in the ``window`` days after the cutoff, which
    ``days`` counts.  Every pair has a row; its scores are NULL with fewer than
    ``min_days`` training days or without a day to score.
    """
    keys = list(keys)
    last = daily.groupBy(*keys).agg(F.max("ds").alias("last_day"))
    cutoffs = last.select(
        *keys, F.explode(F.array(*[F.date_sub("last_day", int(o)) for o in offsets])).alias("cutoff")
    )
    training = daily.join(cutoffs, keys, "inner").where(F.col("ds") <= F.col("cutoff"))
    fitted = fit_series(
        training.select(*keys, "cutoff", "ds", "y"),
        keys + ["cutoff"],
        horizon=window,
        min_days=min_days,
        options=options,
        cutoff_column="cutoff",
    ).where("is_future")
    after = (F.col("ds") > F.col("cutoff")) & (F.col("ds") <= F.date_add("cutoff", window))
    actual = daily.select(*keys, "ds", "y").join(cutoffs, keys).where(after)
    forecast = fitted.select(*keys, "cutoff", "ds", "yhat", "yhat_lower", "yhat_upper")
    inside = (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    scores = (
        actual.join(forecast, [*keys, "cutoff", "ds"], "left")
        .groupBy(*keys, "cutoff")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
            (F.lit(100.0) * F.avg(inside.cast("double"))).alias("coverage_pct"),
        )
    )
    return cutoffs.join(scores, [*keys, "cutoff"], "left").select(
        *keys, "cutoff", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "mae", "coverage_pct"
    )
