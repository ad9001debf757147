"""Per-series fit of an additive trend-plus-seasonality demand model (NumPy).

The model follows Taylor and Letham, "Forecasting at Scale" (2018)::

    y(t) = trend(t) + weekly(t) + yearly(t) + noise

- trend: piecewise linear in scaled time, with up to 25 potential changepoints
  spread over the first 80% of the observed rows; slope changes carry a
  Laplace prior whose scale is the changepoint flexibility (0.1).
- weekly: Fourier series of order 3 over the weekday; yearly: order 10 over a
  365.25-day period, fitted only when the history spans at least 365 days.
- The posterior mode is found with iteratively reweighted ridge steps (the
  Laplace prior becomes a quadratic penalty around the previous estimate).
- Bounds: observation noise plus the variance of future slope changes, which
  arrive as a Poisson process with the historical changepoint rate and the
  mean absolute historical slope change as Laplace scale.  At distance ``h``
  past the history (in scaled time) that variance is ``2 * S * b^2 * h^3 / 3``.
  How many such deviations a bound lies from the forecast is not taken from
  the normal distribution but from the errors of refits on days they had not
  seen (conformal prediction), since demand is neither normal nor steady.

This module only imports NumPy, pandas and the standard library so that it can
be shipped to Python workers by value; Spark groups the series and calls
``forecast_frame`` once per series inside ``applyInPandas``.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

EPOCH = np.datetime64("1970-01-01", "D")


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * math.pi * k * days / period
        cols.append(np.cos(angle))
        cols.append(np.sin(angle))
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def _weekly(days: np.ndarray, order: int) -> np.ndarray:
    # The weekday alone decides the weekly terms, so they repeat exactly.
    return _fourier(np.mod(days, 7).astype(float), 7.0, order)


def fit_forecast(
    days: np.ndarray,
    y: np.ndarray,
    future_days: np.ndarray,
    *,
    changepoint_prior: float = 0.1,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    weekly_order: int = 3,
    yearly_order: int = 10,
    yearly_min_span: int = 365,
    seasonality_prior: float = 10.0,
    iterations: int = 30,
) -> dict[str, np.ndarray]:
    """Fit one series and predict its observed and future days.

    ``days`` and ``future_days`` are integer days since 1970-01-01; ``days`` are
    sorted and distinct.  Returns arrays over ``concat(days, future_days)``:
    ``yhat``, ``deviation``, ``trend``, ``weekly``, ``yearly`` and a scalar flag
    ``yearly_fitted``.
    """
    days = np.asarray(days, dtype=np.int64)
    y = np.asarray(y, dtype=float)
    all_days = np.concatenate([days, np.asarray(future_days, dtype=np.int64)])
    n = len(days)
    t0 = days[0]
    span = max(int(days[-1] - t0), 1)
    t = (days - t0) / span
    t_all = (all_days - t0) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    # Potential changepoints at evenly spaced rows of the first part of history.
    hist = int(math.floor(n * changepoint_range))
    n_cp = max(min(n_changepoints, hist - 1), 0)
    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.empty(0)

    def trend_design(tt: np.ndarray) -> np.ndarray:
        hinge = np.maximum(tt[:, None] - cps[None, :], 0.0) if n_cp else np.empty((len(tt), 0))
        return np.column_stack([np.ones_like(tt), tt, hinge])

    yearly_fitted = bool(days[-1] - days[0] >= yearly_min_span)

    def seasonal_design(dd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = _weekly(dd, weekly_order)
        yr = _fourier(dd.astype(float), 365.25, yearly_order) if yearly_fitted else np.empty((len(dd), 0))
        return w, yr

    w_hist, yr_hist = seasonal_design(days)
    x = np.column_stack([trend_design(t), w_hist, yr_hist])
    n_trend = 2 + n_cp
    n_w = w_hist.shape[1]

    # Prior precisions: offset and slope N(0, 5^2); seasonal terms N(0, 10^2).
    base_prec = np.zeros(x.shape[1])
    base_prec[:2] = 1.0 / 25.0
    base_prec[n_trend:] = 1.0 / (seasonality_prior**2)
    delta_scale = np.full(n_cp, changepoint_prior)

    xtx = x.T @ x
    xty = x.T @ ys
    sigma2 = max(float(np.var(ys)), 1e-6)
    beta = np.zeros(x.shape[1])
    for _ in range(iterations):
        prec = base_prec.copy()
        if n_cp:
            # Laplace prior |d|/tau approximated by d^2 / (2 * tau * |d_prev|).
            prec[2:n_trend] = 1.0 / (changepoint_prior * np.maximum(delta_scale, 1e-6))
        beta = np.linalg.solve(xtx + sigma2 * np.diag(prec) + 1e-10 * np.eye(x.shape[1]), xty)
        resid = ys - x @ beta
        sigma2 = max(float(np.mean(resid * resid)), 1e-8)
        if n_cp:
            delta_scale = np.abs(beta[2:n_trend])

    deltas = beta[2:n_trend]
    w_all, yr_all = seasonal_design(all_days)
    trend = trend_design(t_all) @ beta[:n_trend]
    weekly = w_all @ beta[n_trend : n_trend + n_w]
    yearly = yr_all @ beta[n_trend + n_w :] if yearly_fitted else np.zeros(len(all_days))

    # Uncertainty: noise everywhere, plus future slope changes past the history.
    rate = n_cp  # changepoints per unit of scaled time over the history
    b = float(np.mean(np.abs(deltas))) if n_cp else 0.0
    h = np.maximum(t_all - 1.0, 0.0)
    trend_var = 2.0 * rate * b * b * h**3 / 3.0

    trend_s, weekly_s, yearly_s = trend * scale, weekly * scale, yearly * scale
    yhat = trend_s + weekly_s + yearly_s
    return {
        "yhat": yhat,
        "deviation": np.sqrt(sigma2 + trend_var) * scale,
        "trend": trend_s,
        "weekly": weekly_s,
        "yearly": yearly_s,
        "yearly_fitted": yearly_fitted,
    }


def bound_width(
    days: np.ndarray,
    y: np.ndarray,
    *,
    interval_width: float,
    refits: int,
    refit_window: int,
    min_days: int,
    **options,
) -> float:
    """Deviations between forecast and bound that hold ``interval_width`` of the days.

    The series is refitted at up to ``refits`` earlier cutoffs, ``refit_window``
    days apart, and each refit is scored on the days of the window after it.
    With ``n`` errors in deviations, the bound is the smallest of rank
    ``(n + 1) * interval_width`` or more.  Series with too little history for
    that are given the normal distribution's bound.
    """
    errors = []
    for step in range(1, refits + 1):
        cutoff = days[-1] - step * refit_window
        known, after = days <= cutoff, (days > cutoff) & (days <= cutoff + refit_window)
        if known.sum() < min_days:
            break
        fit = fit_forecast(days[known], y[known], days[after], **options)
        start = int(known.sum())
        errors.append(np.abs(y[after] - fit["yhat"][start:]) / fit["deviation"][start:])
    errors = np.sort(np.concatenate(errors)) if errors else np.empty(0)
    rank = math.ceil((len(errors) + 1) * interval_width)
    if rank > len(errors):
        return NormalDist().inv_cdf(0.5 + interval_width / 2.0)
    return float(errors[rank - 1])


def forecast_frame(
    pdf: pd.DataFrame,
    keys: list[str],
    horizon: int,
    min_days: int,
    options: dict,
    cutoff_column: str | None = None,
) -> pd.DataFrame:
    """Forecast one series given as a pandas frame of keys, ``ds`` and ``y``.

    Returns the observed days and the ``horizon`` days after the last observed
    day (or after ``cutoff_column``'s value when given), or an empty frame for
    a series with fewer than ``min_days`` observed days.
    """
    columns = keys + ["ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly", "yearly_fitted", "is_future"]
    pdf = pdf.dropna(subset=["ds", "y"])
    if len(pdf) < min_days:
        return pd.DataFrame({c: pd.Series([], dtype=object) for c in columns})
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"]).values.astype("datetime64[D]")
    days = (ds - EPOCH).astype(np.int64)
    last = days[-1]
    if cutoff_column is not None:
        last = int((np.datetime64(pd.Timestamp(pdf[cutoff_column].iloc[0]).date(), "D") - EPOCH).astype(np.int64))
    future = last + np.arange(1, horizon + 1, dtype=np.int64)
    y = pdf["y"].to_numpy(dtype=float)
    bounds = {name: options[name] for name in ("interval_width", "refits", "refit_window")}
    model = {name: value for name, value in options.items() if name not in bounds}
    fit = fit_forecast(days, y, future, **model)
    half = fit["deviation"] * bound_width(days, y, min_days=min_days, **bounds, **model)
    all_days = np.concatenate([days, future])
    out = pd.DataFrame(
        {
            "ds": (EPOCH + all_days.astype("timedelta64[D]")).astype("datetime64[ns]"),
            "yhat": fit["yhat"],
            "yhat_lower": fit["yhat"] - half,
            "yhat_upper": fit["yhat"] + half,
            "trend": fit["trend"],
            "weekly": fit["weekly"],
            "yearly": fit["yearly"],
            "yearly_fitted": fit["yearly_fitted"],
            "is_future": np.concatenate([np.zeros(len(days), bool), np.ones(len(future), bool)]),
        }
    )
    for k in reversed(keys):
        out.insert(0, k, pdf[k].iloc[0])
    return out[columns]
