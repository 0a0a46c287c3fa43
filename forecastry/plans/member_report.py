"""Distinct enrolled members per health plan: twelve months of forecasts
shown after the monthly history, trained, forecast and reported in one job
with no stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecaster, inputs, series
from ..operators.reports import typed_null
from ..session import reuse
from ..sources.tables import Tables

HORIZON = 12


def plan_member_report(ff: DataFrame, horizon: int = HORIZON, min_points: int = 12) -> DataFrame:
    """Actual member counts per (plan, month) followed by forecasts.

    Forecasts come from series with a non-NULL plan and at least
    ``min_points`` rows, and are kept only after the greatest actual month
    over all plans.  Plans are lower-cased in the result.
    """
    # Actuals, training input and the cutoff all read these counts: one small
    # aggregate per (plan, month), computed once.
    counts = reuse(inputs.distinct_members(ff))
    bound = counts.select(
        F.lit("plan_members").alias("model_name"), F.col("health_plan").alias("series"),
        F.col("vb_report_month").alias("period"), F.col("member_count").cast("double").alias("value"),
        F.lit("monthly").alias("time_grain"))
    model = forecaster.fit_seasonal_trend(series.scope_training(bound, min_points))
    pred = forecaster.predict(model, horizon)
    cutoff = counts.agg(F.max("vb_report_month")).scalar()
    fc = pred.where(F.col("forecast_date") > cutoff)
    actual = counts.select(F.col("vb_report_month").alias("period"),
                           F.lower("health_plan").alias("series"),
                           F.col("member_count").cast("double").alias("value"),
                           F.lit(False).alias("is_forecast"),
                           typed_null("double").alias("yhat_lower"),
                           typed_null("double").alias("yhat_upper"))
    fcast = fc.select(F.col("forecast_date").alias("period"), F.lower("series").alias("series"),
                      F.col("yhat").alias("value"), F.lit(True).alias("is_forecast"),
                      "yhat_lower", "yhat_upper")
    return actual.unionByName(fcast)


def plan_member_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_member_report(Tables(spark, tables_dir)["fact_care_gap_ff"])
