"""Forecast quality against actuals that arrived later, and backtests.

Stored forecasts are matched to actuals on (model ignoring case, series
lower-cased, date = period); the actual is the mean of the non-NULL values
of that period.  All measures are grouped aggregations; quantiles use
Spark's mergeable approximate percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import sized_broadcast
from . import forecaster

QUANTILE_ACCURACY = 10_000


def actual_means(bound: DataFrame, lower_series: bool = True) -> DataFrame:
    """Mean non-NULL value per (model, series, period)."""
    s = F.lower("series") if lower_series else F.col("series")
    return (bound.where(F.col("value").isNotNull() & F.col("series").isNotNull()
                        & F.col("period").isNotNull())
            .groupBy("model_name", s.alias("series"), "period")
            .agg(F.avg("value").alias("actual")))


def matched_forecasts(output: DataFrame, bound: DataFrame, model_names: DataFrame) -> DataFrame:
    """Distinct stored forecasts with their later actual, per registry model."""
    names = sized_broadcast(model_names.select("model_name", F.lower("model_name").alias("_k")))
    fc = output.where(~F.isnan("yhat")).join(
        names.withColumnRenamed("model_name", "_reg"), F.lower(output["model_name"]) == F.col("_k")).distinct()
    fc = fc.select(F.col("_reg").alias("model_name"), F.lower("series").alias("series"),
                   F.col("forecast_date").alias("period"), "horizon_periods", "yhat",
                   "yhat_lower", "yhat_upper")
    return fc.join(actual_means(bound), ["model_name", "series", "period"])


def accuracy(matched: DataFrame) -> DataFrame:
    err = F.col("yhat") - F.col("actual")
    return matched.groupBy("model_name", "horizon_periods").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs("actual"))).alias("mape"))


def coverage(matched: DataFrame) -> DataFrame:
    x = matched.where(F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull())
    inside = (F.col("yhat_lower") <= F.col("actual")) & (F.col("actual") <= F.col("yhat_upper"))
    return x.groupBy("model_name", "horizon_periods").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("inside"),
        (F.count_if(inside) / F.count(F.lit(1))).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"))


def error_quantiles(matched: DataFrame) -> DataFrame:
    e = F.abs(F.col("yhat") - F.col("actual"))
    q = F.percentile_approx(e, [0.5, 0.9], QUANTILE_ACCURACY)
    return matched.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def outside_interval(output: DataFrame, runs: DataFrame, bound: DataFrame, model_names: DataFrame) -> DataFrame:
    """Actuals outside the interval of the last forecast made before them.

    Of the runs that forecast an actual, had no failure and knew only earlier periods, the one with the latest
    cutoff decides, then the latest one run, then the greatest id.  Forecasts without an interval don't count,
    and an actual on a bound is inside.
    """
    names = sized_broadcast(model_names.select(F.col("model_name").alias("_reg"), F.lower("model_name").alias("_k")))
    fc = output.where(F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull()).distinct()
    fc = fc.join(names, F.lower("model_name") == F.col("_k")).drop("model_name", "_k").withColumnsRenamed(
        {"_reg": "model_name", "forecast_date": "period"}).withColumn("series", F.lower("series"))
    known = runs.where(F.col("data_as_of_month").isNotNull() & (F.lower("status") != "failed")).select(
        "forecast_run_id", "data_as_of_month", "run_timestamp").distinct()
    actual = actual_means(forecaster.usable_rows(bound))
    x = (fc.join(actual, ["model_name", "series", "period"]).join(known, "forecast_run_id")
         .where(F.col("data_as_of_month") < F.col("period"))
         .withColumn("_made", F.struct("data_as_of_month", "run_timestamp", "forecast_run_id")))
    last = F.max("_made").over(Window.partitionBy("model_name", "series", "period"))
    return x.withColumn("_last", last).where(
        (F.col("_made") == F.col("_last")) & ((F.col("actual") < F.col("yhat_lower")) | (F.col("actual") > F.col("yhat_upper")))
    ).select("model_name", "series", "period", "actual", "yhat", "yhat_lower", "yhat_upper", "forecast_run_id")


def backtest(scoped: DataFrame, origins: int = 6, horizon: int = 3,
             min_points: int = 12) -> DataFrame:
    """Refit every series at its ``origins`` latest periods before its last one.

    Each (series, origin) training set is the series' rows up to the origin, if
    they number at least ``min_points``; rows without a value count, though no
    fit uses them.  All sets are fitted together by adding ``origin`` to the
    series key, so the whole backtest is one grouped job.
    """
    scoped = scoped.where(F.col("period").isNotNull())
    periods = scoped.select("model_name", "series", "period").distinct()
    w = Window.partitionBy("model_name", "series").orderBy(F.col("period").desc())
    ranked = periods.withColumn("_r", F.row_number().over(w))
    cand = ranked.where((F.col("_r") >= 2) & (F.col("_r") <= origins + 1)).select(
        "model_name", "series", F.col("period").alias("origin"))
    train = scoped.join(cand, ["model_name", "series"]).where(F.col("period") <= F.col("origin"))
    keys = ["model_name", "series", "origin"]
    counted = train.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    train = counted.where(F.col("_n") >= min_points).drop("_n")
    coef = forecaster.fit_seasonal_trend(train, keys)
    pred = forecaster.predict(coef, horizon, keys=keys)
    actual = actual_means(scoped, lower_series=False).withColumnRenamed("period", "forecast_date")
    j = pred.join(actual, ["model_name", "series", "forecast_date"])
    return j.select("model_name", "series", "origin", "horizon_periods", "forecast_date", "yhat",
                    "actual", F.abs(F.col("yhat") - F.col("actual")).alias("abs_error"))
