"""One learned forecaster per metric, shared by all of its series.

Like a hosted forecasting service, the model learns across series: every
(series, period) with its lags present is a training example, values are
scaled by the series' mean absolute level so that large and small series
share one set of weights.  Features are an intercept, the recent lags (1..6)
and the seasonal lags (m and m + 1), which carry each series' own seasonal
shape.  Fitting is ridge-regularised least squares through the normal
equations: one distributed aggregation gives every metric's X'X and X'y at
once, and the small systems are solved on the driver.  Forecasts are produced recursively for h = 1..H inside
one JVM-side ``aggregate`` expression per series, feeding each prediction
back as the newest lag, so no Python runs per row.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grains import SEASON_LENGTH, add_periods_by, period_index_by, season_length_by
from ..functions.sizing import sized_broadcast
from ..session import reuse

LAGS = 6
REG_PARAM = 1e-3


def lag_set(grain: str, lags: int = LAGS) -> list[int]:
    m = SEASON_LENGTH[grain]
    extra = [m, m + 1] if m > 1 else []
    return sorted(set(range(1, lags + 1)) | set(extra))


def series_frame(scoped: DataFrame) -> DataFrame:
    """One scaled value per (model, series, t)."""
    usable = scoped.where(F.col("value").isNotNull() & ~F.isnan("value")
                          & F.col("period").isNotNull() & F.col("series").isNotNull())
    per = usable.groupBy("model_name", "series", "time_grain", "period").agg(
        F.avg("value").alias("y"))
    per = per.withColumn("t", period_index_by("period", "time_grain")) \
             .withColumn("m", season_length_by("time_grain"))
    w = Window.partitionBy("model_name", "series")
    scale = F.avg(F.abs("y")).over(w)
    per = per.withColumn("scale", F.when(scale > 0, scale).otherwise(F.lit(1.0)))
    return per.withColumn("z", F.col("y") / F.col("scale"))


def lag_choices(grain: str) -> list[list[int]]:
    """Lag sets to try in turn, from the seasonal one down to the mean level alone."""
    return [lag_set(grain), [1, 2, 3], [1], []]


def training_examples(frame: DataFrame, lag_sets: dict[str, list[int]]) -> DataFrame:
    """Feature rows of every model in one pass: lags at exact calendar distance.

    ``x`` is [1, lag_k for k in the model's lag set]; a row lag is used only
    when it lies exactly k periods back, so examples next to a gap are left
    out rather than given a wrong lag.
    """
    all_lags = sorted(set().union(*lag_sets.values()))
    w = Window.partitionBy("model_name", "series").orderBy("t")
    x = frame.where(F.col("model_name").isin(list(lag_sets)))
    cols = []
    for k in all_lags:
        exact = (F.col("t") - F.lag("t", k).over(w)) == k
        cols.append(F.when(exact, F.lag("z", k).over(w)).alias(f"lag{k}"))
    x = x.select("model_name", "z", *cols)
    feats = None
    for name, lags in lag_sets.items():
        arr = F.array(F.lit(1.0), *[F.col(f"lag{k}") for k in lags])
        cond = F.col("model_name") == name
        feats = F.when(cond, arr) if feats is None else feats.when(cond, arr)
    x = x.select("model_name", "z", feats.alias("x"))
    return x.where(F.forall("x", lambda v: v.isNotNull()))


def normal_equations(examples: DataFrame, width: int) -> DataFrame:
    """Per model: sums of x x' (upper triangle), x y and y y in one pass.

    Plain ``sum`` aggregates keep the pass inside generated code and are
    partially aggregated before the shuffle, so a metric holding most of the
    examples costs no more than the others.
    """
    x = [F.coalesce(F.try_element_at("x", F.lit(i + 1)), F.lit(0.0)) for i in range(width)]
    sums = [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(width) for j in range(i, width)]
    sums += [F.sum(x[i] * F.col("z")).alias(f"xy_{i}") for i in range(width)]
    return examples.groupBy("model_name").agg(*sums, F.sum(F.col("z") * F.col("z")).alias("yy"),
                                              F.count(F.lit(1)).alias("n"))


def fit_global(frame: DataFrame, grains: dict[str, str], reg_param: float = REG_PARAM) -> DataFrame:
    """Per metric: intercept, lag positions and weights, residual spread.

    Ridge least squares ``(X'X / n + reg I) w = X'y / n`` per metric.  Only
    the per-metric sufficient statistics reach the driver (a few dozen
    numbers), never the examples.  A metric whose histories are too short for
    its lags is fitted with fewer, at last with its mean level.
    """
    rows = []
    for choice in range(len(lag_choices("monthly"))):
        fitted = {r[0] for r in rows}
        left = {name: lag_choices(g)[choice] for name, g in grains.items() if name not in fitted}
        if left:
            rows += fit_lags(frame, left, reg_param)
    return frame.sparkSession.createDataFrame(
        rows, "model_name string, lag_idx array<int>, intercept double, w_lags array<double>, rmse double")


def fit_lags(frame: DataFrame, lag_sets: dict[str, list[int]], reg_param: float) -> list[tuple]:
    """Weights of the metrics that have more examples than weights."""
    width, rows = 1 + max(map(len, lag_sets.values())), []
    for r in normal_equations(training_examples(frame, lag_sets), width).collect():  # one row a metric
        lags = lag_sets[r.model_name]
        p, n = 1 + len(lags), r.n
        if lags and n <= p:
            continue
        xtx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        xty = np.array([r[f"xy_{i}"] for i in range(p)])
        w = np.linalg.solve(xtx / n + reg_param * np.eye(p), xty / n)
        sse = max(r.yy - 2 * w @ xty + w @ xtx @ w, 0.0)
        rows.append((r.model_name, lags, float(w[0]), [float(v) for v in w[1:]],
                     float(np.sqrt(sse / n))))
    return rows


def forecast_global(frame: DataFrame, weights: DataFrame, periods: int,
                    level: float = 0.95) -> DataFrame:
    """Recursive ``periods``-step forecasts of every series from its own history.

    The state is the series' recent history by calendar position (newest
    first); a missing period reads as the series' mean level.
    """
    z = NormalDist().inv_cdf(0.5 + level / 2)
    w = sized_broadcast(weights.withColumn("_depth", F.coalesce(F.array_max("lag_idx"), F.lit(1))))
    last = frame.groupBy("model_name", "series").agg(F.max("t").alias("last_t"))
    x = frame.join(last, ["model_name", "series"]).join(w, "model_name")
    x = x.where(F.col("t") > F.col("last_t") - F.col("_depth"))
    state = x.groupBy("model_name", "series", "time_grain", "scale", "last_t", "_depth",
                      "lag_idx", "intercept", "w_lags", "rmse").agg(
        F.max("period").alias("last_period"),
        F.map_from_entries(F.collect_list(F.struct("t", "z"))).alias("_by_t"))
    hist = F.transform(F.sequence(F.lit(0), F.col("_depth") - 1),
                       lambda i: F.coalesce(F.element_at("_by_t", F.col("last_t") - i), F.lit(1.0)))
    state = state.withColumn("hist", hist)

    def step(acc, h):
        lag_part = F.aggregate(
            F.zip_with("w_lags", "lag_idx", lambda wk, k: wk * F.element_at(acc["hist"], k)),
            F.lit(0.0), lambda total, v: total + v)
        pred = lag_part + F.col("intercept")
        new_hist = F.concat(F.array(pred), F.slice(acc["hist"], 1, F.col("_depth") - 1))
        return F.struct(new_hist.alias("hist"), F.concat(acc["preds"], F.array(pred)).alias("preds"))

    init = F.struct(F.col("hist").alias("hist"), F.array().cast("array<double>").alias("preds"))
    rec = F.aggregate(F.sequence(F.lit(1), F.lit(periods)), init, step)
    out = state.select("model_name", "series", "time_grain", "last_period", "scale", "rmse",
                       F.posexplode(rec["preds"]).alias("_i", "_z"))
    h = (F.col("_i") + 1).cast("int")
    yhat = F.col("_z") * F.col("scale")
    half = F.lit(z) * F.col("rmse") * F.col("scale") * F.sqrt(h.cast("double"))
    return out.select("model_name", "series",
                      add_periods_by("last_period", "time_grain", h).alias("forecast_date"),
                      h.alias("horizon_periods"), yhat.alias("yhat"),
                      (yhat - half).alias("yhat_lower"), (yhat + half).alias("yhat_upper"))


def global_forecast(scoped: DataFrame, periods, grains) -> DataFrame:
    """Fit per metric and forecast every series.

    ``periods``: one horizon, or model_name -> horizon; ``grains``: a list of
    model names (monthly) or a dict model_name -> grain.
    """
    if not isinstance(grains, dict):
        grains = {g: "monthly" for g in grains}
    frame = reuse(series_frame(scoped))
    weights = fit_global(frame, grains)
    horizon = periods if isinstance(periods, int) else max(periods.values())
    out = forecast_global(frame, weights, horizon)
    if not isinstance(periods, int):
        pairs = []
        for k, v in periods.items():
            pairs += [F.lit(k), F.lit(int(v))]
        out = out.where(F.col("horizon_periods")
                        <= F.element_at(F.create_map(*pairs), F.col("model_name")))
    return out
