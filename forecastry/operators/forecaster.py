"""Seasonal-trend least squares, fitted for every series in one job.

Model per series: ``y = level[season] + b * t`` with a common slope ``b``
and one level per season (trend plus seasonal dummies).  Centring within
each season (Frisch-Waugh) reduces the fit to grouped moments:

    per (series, season): n_s, mean_t_s, mean_y_s, Sxx_s, Sxy_s, Syy_s
    per series:           b = sum Sxy_s / sum Sxx_s   (0 when Sxx = 0)
                          sigma^2 = max(sum Syy_s - b sum Sxy_s, 0) / (n - m - 1)
    forecast at t:        yhat = mean_y_s + b (t - mean_t_s)
                          bounds = yhat -/+ z sigma sqrt(1 + 1/n_s + (t - mean_t_s)^2 / Sxx)

A series uses one season (plain linear trend) unless every season of its
grain has at least two points.  The pooled moments of that fallback are
combined exactly from the per-season moments, so the data is aggregated
once.  Moments use Spark's numerically stable ``var_pop``/``covar_pop``.

The stored model is one row per series with the per-season means in a small
array (at most 52 entries), so forecasting is a pure projection: no join
and no shuffle.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grains import add_periods_by, period_index_by, season_length_by

DEFAULT_LEVEL = 0.95


def normal_quantile(level: float = DEFAULT_LEVEL) -> float:
    if not 0 < level < 1:
        raise ValueError("level must lie strictly between 0 and 1")
    return NormalDist().inv_cdf(0.5 + level / 2)


def usable_rows(scoped: DataFrame) -> DataFrame:
    """Rows the fit uses: non-NULL period, non-NULL and non-NaN value."""
    return scoped.where(F.col("period").isNotNull() & F.col("value").isNotNull()
                        & ~F.isnan("value"))


SERIES_KEYS = ("model_name", "series")


def season_moments(scoped: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per (series keys, season) moments of t and y."""
    keys = list(keys)
    rows = usable_rows(scoped).select(
        *keys, "time_grain", "period", F.col("value").alias("y"),
        period_index_by("period", "time_grain").alias("t"),
        season_length_by("time_grain").alias("m_full"))
    rows = rows.withColumn("s", F.pmod("t", "m_full"))
    n = F.count(F.lit(1))
    return rows.groupBy(*keys, "time_grain", "m_full", "s").agg(
        n.alias("n_s"),
        F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"),
        (F.var_pop("t") * n).alias("sxx"), (F.covar_pop("t", "y") * n).alias("sxy"),
        (F.var_pop("y") * n).alias("syy"),
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.max("t").alias("last_t"))


def fit_seasonal_trend(scoped: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Coefficient table, one row per trained series.

    ``scoped`` has the key columns (default model_name, series), period,
    value and time_grain.  Series whose rows are all unusable are absent.
    """
    keys = list(keys)
    per = season_moments(scoped, keys)
    g = per.groupBy(*keys, "time_grain", "m_full").agg(
        F.sum("n_s").alias("n"),
        F.count_if(F.col("n_s") >= 2).alias("seasons_ok"),
        (F.sum(F.col("n_s") * F.col("mean_t")) / F.sum("n_s")).alias("mt"),
        (F.sum(F.col("n_s") * F.col("mean_y")) / F.sum("n_s")).alias("my"),
        F.sum("sxx").alias("sxx_w"), F.sum("sxy").alias("sxy_w"), F.sum("syy").alias("syy_w"),
        F.min("first_period").alias("first_period"), F.max("last_period").alias("last_period"),
        F.max("last_t").alias("last_t"),
        F.sort_array(F.collect_list(F.struct(
            F.col("s").cast("long").alias("s"), "n_s", "mean_t", "mean_y"))).alias("seas"))

    def spread(f):  # sum over seasons of n_s * f(x)
        return F.aggregate("seas", F.lit(0.0), lambda acc, x: acc + x["n_s"] * f(x))

    mt, my = F.col("mt"), F.col("my")
    pooled_sxx = F.col("sxx_w") + spread(lambda x: (x["mean_t"] - mt) * (x["mean_t"] - mt))
    pooled_sxy = F.col("sxy_w") + spread(lambda x: (x["mean_t"] - mt) * (x["mean_y"] - my))
    pooled_syy = F.col("syy_w") + spread(lambda x: (x["mean_y"] - my) * (x["mean_y"] - my))
    seasonal = (F.col("m_full") > 1) & (F.col("seasons_ok") == F.col("m_full"))

    fit = g.select(
        *keys, "time_grain",
        F.when(seasonal, F.col("m_full")).otherwise(1).cast("int").alias("m"),
        F.col("n").alias("n_points"), "first_period", "last_period", "last_t",
        F.when(seasonal, F.col("sxx_w")).otherwise(pooled_sxx).alias("sxx"),
        F.when(seasonal, F.col("sxy_w")).otherwise(pooled_sxy).alias("sxy"),
        F.when(seasonal, F.col("syy_w")).otherwise(pooled_syy).alias("syy"),
        F.when(seasonal, F.col("seas")).otherwise(F.array(F.struct(
            F.lit(0).cast("long").alias("s"), F.col("n").alias("n_s"),
            mt.alias("mean_t"), my.alias("mean_y")))).alias("seasons"))
    b = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", b)
    dof = F.col("n_points") - F.col("m") - 1
    rss = F.greatest(F.col("syy") - F.col("b") * F.col("sxy"), F.lit(0.0))
    sigma = F.when((dof > 0) & (F.col("sxx") > 0), F.sqrt(rss / dof))
    return fit.select(*keys, "time_grain", "m", "n_points", "first_period",
                      "last_period", "last_t", "b", "sxx", sigma.alias("sigma"), "seasons")


def _horizon_col(periods) -> F.Column:
    if isinstance(periods, int):
        if periods < 1:
            raise ValueError("forecast horizon must be at least 1")
        return F.lit(periods)
    bad = {k: v for k, v in periods.items() if v is None or v < 1}
    if bad:
        raise ValueError(f"forecast horizon must be at least 1: {bad}")
    pairs = []
    for k, v in periods.items():
        pairs += [F.lit(k), F.lit(int(v))]
    return F.element_at(F.create_map(*pairs), F.col("model_name"))


def season_at(t) -> F.Column:
    """The season of a coefficient row that holds period ``t``."""
    return F.element_at("seasons", (F.pmod(t, F.col("m")) + 1).cast("int"))


def value_at(t) -> F.Column:
    """Point forecast of a coefficient row for period ``t``."""
    t = F.col(t) if isinstance(t, str) else t
    return season_at(t)["mean_y"] + F.col("b") * (t - season_at(t)["mean_t"])


def predict(model: DataFrame, periods, level: float = DEFAULT_LEVEL,
            keys=SERIES_KEYS) -> DataFrame:
    """``periods`` future points per series from each series' own last period.

    ``periods`` is one horizon for all, or a dict model_name -> horizon.
    Needs no retraining: only the stored coefficients are read.
    """
    keys = list(keys)
    z = normal_quantile(level)
    h = F.explode(F.sequence(F.lit(1), _horizon_col(periods))).alias("horizon_periods")
    x = model.select("*", h)
    t = F.col("last_t") + F.col("horizon_periods")
    e = season_at(t)
    dt = t - e["mean_t"]
    x = x.select(*keys, "time_grain", "last_period", "horizon_periods",
                 value_at(t).alias("yhat"),
                 (F.lit(z) * F.col("sigma") * F.sqrt(
                     F.lit(1.0) + F.lit(1.0) / e["n_s"] + dt * dt / F.col("sxx"))).alias("_half"))
    return x.select(
        *keys,
        add_periods_by("last_period", "time_grain", F.col("horizon_periods")).alias("forecast_date"),
        F.col("horizon_periods").cast("int").alias("horizon_periods"),
        "yhat",
        (F.col("yhat") - F.col("_half")).alias("yhat_lower"),
        (F.col("yhat") + F.col("_half")).alias("yhat_upper"))


def fitted_summary(model: DataFrame) -> DataFrame:
    """Per trained series: rows used and the span they cover."""
    return model.select("model_name", "series", "n_points", "first_period", "last_period")
