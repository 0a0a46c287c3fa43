"""Additive Holt-Winters exponential smoothing with weights tuned per series.

Spark groups the rows by series and hands each series - one value per
period, so at most a few hundred points - to a small NumPy routine through
``applyInPandas``.  The smoothing recursion is sequential within a series,
which the built-in column functions cannot express; every series is
independent, so the work spreads over as many tasks as there are series.

Per series: repeated periods are averaged, missing periods inside the span
are filled by linear interpolation, and (alpha, beta, gamma) are chosen on a
grid by the smallest one-step-ahead squared error.  A series with fewer
than two full seasons uses Holt's linear trend (no season).  Intervals are
normal, from the one-step residual spread widened by the horizon.
"""

from __future__ import annotations

import itertools
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grains import SEASON_LENGTH, add_periods_by, period_index_by

# Ship this module's functions to Python workers by value, so executors need
# only NumPy and pandas installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID = (0.1, 0.3, 0.5, 0.7, 0.9)
GRID_SEASON = (0.05, 0.2, 0.5)
OUTPUT_SCHEMA = ("model_name string, series string, time_grain string, last_period date, "
                 "horizon_periods int, yhat double, yhat_lower double, yhat_upper double, "
                 "alpha double, beta double, gamma double")
OUTPUT_COLUMNS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]


def holt_winters(y: np.ndarray, m: int, alpha, beta, gamma):
    """Additive Holt-Winters run for many weight triples at once.

    ``alpha``, ``beta``, ``gamma`` are arrays of equal length K; the loop runs
    over time only and updates all K candidate models together.  Returns the
    one-step errors (K x steps) and the final level, trend and season.
    """
    alpha, beta, gamma = (np.asarray(v, dtype=float) for v in (alpha, beta, gamma))
    k, n = len(alpha), len(y)
    if m > 1:
        level = np.full(k, y[:m].mean())
        trend = np.full(k, (y[m:2 * m].mean() - y[:m].mean()) / m)
        season = np.tile(y[:m] - y[:m].mean(), (k, 1))
        start = m
    else:
        level = np.full(k, y[0])
        trend = np.full(k, y[1] - y[0] if n > 1 else 0.0)
        season = np.zeros((k, 1))
        start = 1
    errs = np.empty((k, max(n - start, 0)))
    for i in range(start, n):
        j = i % m
        s = season[:, j]
        errs[:, i - start] = y[i] - (level + trend + s)
        new_level = alpha * (y[i] - s) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        if m > 1:
            season[:, j] = gamma * (y[i] - new_level) + (1 - gamma) * s
        level = new_level
    return errs, level, trend, season


def fit_and_forecast(pdf: pd.DataFrame, horizon: int, z: float) -> pd.DataFrame:
    g = pdf.groupby("t", sort=True)["value"].mean()
    model, series, grain = pdf["model_name"].iat[0], pdf["series"].iat[0], pdf["time_grain"].iat[0]
    m_full = SEASON_LENGTH[grain]
    t0, t1 = int(g.index.min()), int(g.index.max())
    y = g.reindex(range(t0, t1 + 1)).interpolate(method="linear").to_numpy(dtype=float)
    m = m_full if m_full > 1 and len(y) >= 2 * m_full else 1
    grid = np.array(list(itertools.product(GRID, GRID, GRID_SEASON if m > 1 else (0.0,))))
    errs, level, trend, season = holt_winters(y, m, grid[:, 0], grid[:, 1], grid[:, 2])
    sse = (errs ** 2).sum(axis=1)
    best = int(np.argmin(sse))
    a, b, c = grid[best]
    steps = errs.shape[1]
    sigma = float(np.sqrt(sse[best] / steps)) if steps > 1 else float("nan")
    last_period = pdf["period"].max()
    n = len(y)
    rows = []
    for h in range(1, horizon + 1):
        s = season[best, (n - 1 + h) % m] if m > 1 else 0.0
        yhat = float(level[best] + h * trend[best] + s)
        # Growth of the h-step error variance for additive smoothing with trend.
        grow = 1 + (h - 1) * (a * a * (1 + h * b + h * (2 * h - 1) * b * b / 6))
        half = z * sigma * np.sqrt(grow) if np.isfinite(sigma) else np.nan
        rows.append((model, series, grain, last_period, h, yhat, yhat - half, yhat + half,
                     float(a), float(b), float(c)))
    return pd.DataFrame(rows, columns=OUTPUT_COLUMNS)


def smoothing_forecast(scoped: DataFrame, periods: int = 12, level: float = 0.95) -> DataFrame:
    """Forecasts of every series with a usable value.

    Two periods give a straight line and one its own level; neither leaves
    errors to learn a spread from, so their bounds are NaN.

    Output: model_name, series, forecast_date, horizon_periods, yhat,
    yhat_lower, yhat_upper and the chosen weights.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2)
    usable = (scoped.where(F.col("value").isNotNull() & ~F.isnan("value")
                           & F.col("period").isNotNull() & F.col("series").isNotNull())
              .select("model_name", "series", "time_grain", "period", "value",
                      period_index_by("period", "time_grain").alias("t")))
    # Python work per series is the cost here, so spread the series over all
    # cores explicitly instead of letting a small shuffle coalesce into one task.
    tasks = 2 * usable.sparkSession.sparkContext.defaultParallelism
    out = usable.repartition(tasks, "model_name", "series").groupBy("model_name", "series").applyInPandas(
        lambda pdf: fit_and_forecast(pdf, periods, z), OUTPUT_SCHEMA)
    return out.select("model_name", "series",
                      add_periods_by("last_period", "time_grain", F.col("horizon_periods"))
                      .alias("forecast_date"),
                      "horizon_periods", "yhat", "yhat_lower", "yhat_upper", "alpha", "beta",
                      "gamma")
