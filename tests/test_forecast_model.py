"""The demand model on built series: recovery, coverage, gates and laws."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockpulse.functions import trend_model
from stockpulse.operators import demand
from stockpulse.operators import forecast as ops
from stockpulse.plans.cleaned import order_lines_clean

WEEKLY = np.array([3.0, 1.0, 0.0, -1.0, -2.0, 4.0, -5.0])  # Monday .. Sunday


def _series(name, start, n, fn, seed=0, noise=1.0, step=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        d = start + dt.timedelta(days=i * step)
        rows.append((name, d, float(fn(i, d) + rng.normal(0, noise))))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["category_name", "ds", "y"]))


def _trend_weekly_yearly(i, d):
    return 50 + 0.02 * i + WEEKLY[d.weekday()] + 6 * np.sin(2 * np.pi * d.timetuple().tm_yday / 365.25)


@pytest.fixture(scope="module")
def fitted(spark):
    start = dt.date(2015, 1, 1)
    rows = (
        _series("seasonal", start, 890, _trend_weekly_yearly, seed=1)
        + _series("kink", start, 400, lambda i, d: 20 + (0.05 * i if i < 200 else 10 + 0.3 * (i - 200)), seed=2)
        + _series("flat", start, 100, lambda i, d: 7.0, noise=0.0)
        + _series("short", start, 59, lambda i, d: 5.0)
        + _series("sixty", start, 60, lambda i, d: 5.0 + i % 3)
        + _series("span364", start, 61, lambda i, d: 5.0 + (i % 7), step=6)
    )
    rows += [("span365", start + dt.timedelta(days=6 * i if i < 60 else 365), 5.0 + i % 4) for i in range(61)]
    daily = _frame(spark, rows)
    out = ops.fit_series(daily.where(~((F.col("category_name") == "seasonal") & (F.col("ds") >= F.lit("2017-03-11")))))
    return daily, out.toPandas()


def test_short_series_is_skipped_and_sixty_is_fitted(fitted):
    _, out = fitted
    names = set(out.category_name)
    assert "short" not in names and "sixty" in names


def test_each_series_gets_ninety_days_after_its_own_last_day(fitted):
    daily, out = fitted
    last = {r.category_name: r.last for r in daily.groupBy("category_name").agg(F.max("ds").alias("last")).collect()}
    for name, g in out.groupby("category_name"):
        fut = g[g.is_future]
        assert len(fut) == 90
        days = pd.to_datetime(fut.ds).dt.date
        if name != "seasonal":
            assert days.min() == last[name] + dt.timedelta(days=1)
        assert (pd.Series(sorted(days)).diff().dropna() == pd.Timedelta(days=1)).all()


def test_laws_sum_bounds_and_weekday(fitted):
    _, out = fitted
    assert np.allclose(out.trend + out.weekly + out.yearly, out.yhat, rtol=1e-6, atol=1e-9)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
    wd = pd.to_datetime(out.ds).dt.weekday
    spread = out.assign(wd=wd).groupby(["category_name", "wd"]).weekly.agg(lambda s: s.max() - s.min())
    assert (spread < 1e-9).all()


def test_weekly_shape_is_recovered(fitted):
    _, out = fitted
    g = out[out.category_name == "seasonal"]
    prof = g.assign(wd=pd.to_datetime(g.ds).dt.weekday).groupby("wd").weekly.mean().to_numpy()
    assert np.allclose(prof - prof.mean(), WEEKLY - WEEKLY.mean(), atol=0.6)


def test_yearly_only_with_a_year_of_history(fitted):
    _, out = fitted
    assert out[out.category_name == "span364"].yearly.abs().max() == 0
    assert not out[out.category_name == "span364"].yearly_fitted.any()
    assert out[out.category_name == "span365"].yearly_fitted.all()


def test_held_out_days_mostly_inside_bounds(fitted):
    daily, out = fitted
    actual = daily.where(F.col("category_name") == "seasonal").toPandas()
    actual["ds"] = pd.to_datetime(actual.ds)
    g = out[(out.category_name == "seasonal") & out.is_future].assign(ds=lambda x: pd.to_datetime(x.ds))
    m = g.merge(actual, on=["category_name", "ds"])
    inside = ((m.yhat_lower <= m.y) & (m.y <= m.yhat_upper)).mean()
    assert len(m) == 90 and 0.85 <= inside <= 1.0


def test_follows_the_later_slope(fitted):
    _, out = fitted
    g = out[(out.category_name == "kink") & out.is_future].sort_values("ds")
    slope = (g.trend.iloc[-1] - g.trend.iloc[0]) / (len(g) - 1)
    assert abs(slope - 0.3) < 0.05


def test_constant_series_gives_flat_finite_forecast(fitted):
    _, out = fitted
    g = out[out.category_name == "flat"]
    assert np.isfinite(g[["yhat", "yhat_lower", "yhat_upper"]].to_numpy()).all()
    assert np.allclose(g.yhat, 7.0, atol=1e-3)


def test_same_input_same_output(spark, fitted):
    daily, first = fitted
    again = ops.fit_series(daily.where(F.col("category_name") == "kink")).toPandas()
    prev = first[first.category_name == "kink"].sort_values("ds").reset_index(drop=True)
    again = again.sort_values("ds").reset_index(drop=True)
    assert np.array_equal(prev.yhat.to_numpy(), again.yhat.to_numpy())


def test_components_equal_forecast_terms(spark, fitted):
    daily, out = fitted
    train = daily.where((F.col("category_name") == "seasonal") & (F.col("ds") < F.lit("2017-03-11")))
    comps = ops.forecast_components(ops.fit_series(train)).toPandas()
    g = out[out.category_name == "seasonal"].assign(wd=lambda x: pd.to_datetime(x.ds).dt.weekday + 1)
    for r in comps[comps.component == "weekly"].itertuples():
        assert abs(g[g.wd == r.period].weekly.iloc[0] - r.value) < 1e-9
    assert set(comps.component) == {"weekly", "yearly"}
    assert comps[comps.component == "yearly"].period.between(1, 366).all()


def test_bounds_hold_as_many_unseen_days_as_they_promise(spark, sf01):
    scores = ops.backtest(demand.daily_demand(order_lines_clean(spark, sf01))).where("coverage_pct IS NOT NULL")
    total = scores.agg(F.sum("days").alias("days"), (F.sum(F.col("coverage_pct") * F.col("days"))).alias("inside")).first()
    assert total.days > 3_000 and 93 <= total.inside / total.days <= 97


def test_bound_width_is_a_rank_of_unseen_errors():
    options = {k: v for k, v in ops.MODEL_OPTIONS.items() if k not in ("refits", "refit_window")}
    days, noise = np.arange(700), np.random.default_rng(4).standard_t(2, 700)
    wide = trend_model.bound_width(days, 50 + noise, refits=3, refit_window=90, min_days=60, **options)
    assert wide != pytest.approx(1.96, abs=0.01)
    short = trend_model.bound_width(days[:100], 50 + noise[:100], refits=3, refit_window=90, min_days=60, **options)
    assert short == pytest.approx(1.96, abs=0.001)


def test_top_series_read_the_lines_once(spark, sf0001):
    series = demand.top_category_daily(order_lines_clean(spark, sf0001), n=5)
    assert "FileScan" not in series._jdf.queryExecution().executedPlan().toString()
