"""Side-by-side held-out error of the forecasters, per model.

Each trained series keeps its last ``holdout`` periods aside; the three
forecasters are fitted on the rest and scored on the held-out actuals.  All
three fits are the same distributed jobs the forecasts use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import forecaster
from .accuracy import actual_means
from .global_model import global_forecast
from .smoothing import smoothing_forecast


def split_holdout(scoped: DataFrame, holdout: int) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): the last ``holdout`` distinct periods per series.

    A shorter series trains on its first period and holds out the rest.
    """
    periods = scoped.where(F.col("period").isNotNull()).select("model_name", "series", "period").distinct()
    w = Window.partitionBy("model_name", "series").orderBy(F.col("period").desc())
    cut = (periods.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= holdout + 1)
           .groupBy("model_name", "series").agg(F.min("period").alias("_cut")))
    x = scoped.join(cut, ["model_name", "series"])
    return (x.where(F.col("period") <= F.col("_cut")).drop("_cut"),
            x.where(F.col("period") > F.col("_cut")).drop("_cut"))


def compare_forecasters(scoped: DataFrame, grains: dict[str, str], holdout: int = 6) -> DataFrame:
    train, test = split_holdout(scoped, holdout)
    actual = actual_means(test, lower_series=False).withColumnRenamed("period", "forecast_date")
    preds = {
        "seasonal_trend": forecaster.predict(forecaster.fit_seasonal_trend(train), holdout),
        "exponential_smoothing": smoothing_forecast(train, holdout),
        "global_lag_regression": global_forecast(train, holdout, grains),
    }
    parts = []
    for name, p in preds.items():
        j = p.select("model_name", "series", "forecast_date", "yhat").join(
            actual, ["model_name", "series", "forecast_date"])
        err = F.col("yhat") - F.col("actual")
        parts.append(j.groupBy("model_name").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs("actual"))).alias("mape"))
            .withColumn("forecaster", F.lit(name)))
    out = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("model_name").orderBy(F.col("mae").asc_nulls_last(), "forecaster")
    return out.withColumn("rank", F.row_number().over(w)).select(
        "model_name", "forecaster", "n", "mae", "rmse", "mape", "rank")


def series_coefficients(model: DataFrame) -> DataFrame:
    """Readable coefficients of each stored series: slope, levels, spread.

    A season's level is its fitted value moved to the series' last period:
    mean_y_s + slope * (last_t - mean_t_s), in season order.
    """
    levels = F.transform("seasons", lambda x: x["mean_y"] + F.col("b") * (F.col("last_t") - x["mean_t"]))
    return model.select("model_name", "series", "time_grain", "m", "n_points", "first_period",
                        "last_period", F.col("b").alias("slope"), F.col("sigma").alias("residual_sd"),
                        levels.alias("season_levels"))
