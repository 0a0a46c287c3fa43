"""Shape forecaster rows into forecast-history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key, unquote

DEFAULT_SCALE = 9


def round_value(c, scale: int) -> F.Column:
    """Half away from zero to ``scale`` decimals; NULL and NaN pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), c).otherwise(F.round(c, scale))


def history_row(rows: DataFrame, value: str, lower: str, upper: str, scale: int = DEFAULT_SCALE) -> DataFrame:
    """forecast_output rows: the key of run, model, series and date, and rounded values."""
    return rows.select(
        surrogate_key("forecast_run_id", "model_name", "series", "forecast_date").alias("forecast_id"),
        "forecast_run_id", "model_name", "series", "forecast_date",
        F.col("horizon_periods").cast("int").alias("horizon_periods"),
        round_value(value, scale).alias("yhat"), round_value(lower, scale).alias("yhat_lower"),
        round_value(upper, scale).alias("yhat_upper"))


def shape_raw_forecast(raw: DataFrame, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Raw service rows (request_id, model_name, series, ts, forecast, bounds)
    -> forecast_output rows.  Each request is one run.

    Horizons number the rows of a series 1, 2, 3 ... by ``ts``; rows for the same
    time follow each other by their values, NULL first and NaN last."""
    x = raw.select(F.col("request_id").alias("forecast_run_id"), "model_name",
                   unquote("series").alias("series"), F.to_date("ts").alias("forecast_date"),
                   "ts", "forecast", "lower_bound", "upper_bound")
    w = Window.partitionBy("forecast_run_id", "model_name", "series").orderBy(
        "ts", "forecast", "lower_bound", "upper_bound")
    return history_row(x.withColumn("horizon_periods", F.row_number().over(w)),
                       "forecast", "lower_bound", "upper_bound", scale)


def shape_predictions(pred: DataFrame, run_id: str, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Forecaster output -> forecast_output rows of run ``run_id``.

    Horizons are already numbered from each series' last period, so no
    window is needed: the key is a projection.
    """
    return history_row(pred.withColumn("forecast_run_id", F.lit(run_id)), "yhat", "yhat_lower", "yhat_upper", scale)
