"""Reports over the forecast history: latest forecast, actuals plus
forecast, run summary and run health.

The latest run per model is chosen with a grouped ``max`` over a struct
(cutoff, run time, run id), which is partially aggregated before the
shuffle, so a model with most of the runs does not land in one task.  The
winners (one per model) are broadcast after a size check and the history is
filtered by a map-side hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import sized_broadcast
from ..session import reuse

OUTPUT_COLUMNS = ["forecast_id", "forecast_run_id", "model_name", "series", "forecast_date",
                  "horizon_periods", "yhat", "yhat_lower", "yhat_upper"]
LATEST_COLUMNS = OUTPUT_COLUMNS + ["run_timestamp", "data_as_of_month", "forecasting_periods",
                                   "time_grain"]
REPORT_COLUMNS = ["model_name", "period", "series", "value", "is_forecast", "forecast_run_id",
                  "forecast_created_timestamp", "data_as_of_month", "yhat_lower", "yhat_upper"]


def competing_runs(output: DataFrame, runs: DataFrame) -> DataFrame:
    """(model_name, run row) pairs that may be chosen as a model's latest run."""
    batches = output.select("forecast_run_id", "model_name").distinct()
    ok = runs.where(F.col("data_as_of_month").isNotNull()
                    & (F.lower(F.col("status")) != F.lit("failed"))).select(
        "forecast_run_id", "run_timestamp", "data_as_of_month", "forecasting_periods",
        "time_grain")
    return batches.join(ok, "forecast_run_id")


def latest_runs(output: DataFrame, runs: DataFrame) -> DataFrame:
    """One winning run row per output model_name."""
    best = competing_runs(output, runs).groupBy("model_name").agg(F.max(F.struct(
        "data_as_of_month", "run_timestamp", "forecast_run_id", "forecasting_periods",
        "time_grain")).alias("w"))
    return best.select("model_name", "w.*")


def latest_forecast(output: DataFrame, runs: DataFrame) -> DataFrame:
    """Every history row of each model's latest run, with that run's details."""
    # The size probe and the join read the same cached winners, so the
    # history is aggregated once.
    winners = sized_broadcast(reuse(latest_runs(output, runs)))
    return output.join(winners, ["model_name", "forecast_run_id"]).select(*LATEST_COLUMNS)


def typed_null(t: str) -> F.Column:
    return F.lit(None).cast(t)


def actual_plus_forecast(actuals: DataFrame, latest: DataFrame, models: DataFrame) -> DataFrame:
    """Actuals of every model, then the latest forecasts after its last actual.

    ``actuals``: bound rows (model_name, series, period, value);
    ``models``: the enabled model names in registry spelling.  The cutoff is
    per model; series are lower-cased on both sides.
    """
    act = actuals.select(
        "model_name", "period", F.lower("series").alias("series"), "value",
        F.lit(False).alias("is_forecast"), typed_null("string").alias("forecast_run_id"),
        typed_null("timestamp_ntz").alias("forecast_created_timestamp"),
        typed_null("date").alias("data_as_of_month"), typed_null("double").alias("yhat_lower"),
        typed_null("double").alias("yhat_upper"))
    cutoffs = (actuals.groupBy("model_name").agg(F.max("period").alias("_cutoff"))
               .where(F.col("_cutoff").isNotNull())
               .join(models.select("model_name"), "model_name")
               .select(F.lower("model_name").alias("_key"), "_cutoff"))
    fc = latest.join(sized_broadcast(cutoffs), F.lower(latest["model_name"]) == F.col("_key"))
    fc = fc.where(F.col("forecast_date") > F.col("_cutoff")).select(
        "model_name", F.col("forecast_date").alias("period"), F.lower("series").alias("series"),
        F.col("yhat").alias("value"), F.lit(True).alias("is_forecast"), "forecast_run_id",
        F.col("run_timestamp").alias("forecast_created_timestamp"), "data_as_of_month",
        "yhat_lower", "yhat_upper")
    return act.unionByName(fc).select(*REPORT_COLUMNS)


def runtime_seconds(start="start_timestamp", end="end_timestamp") -> F.Column:
    """Whole seconds between the two times after truncating both to the second.

    Computed from calendar fields, so it does not depend on the session zone.
    """
    def secs(c):
        c = F.col(c)
        return (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 86400
                + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c))
    return (secs(end) - secs(start)).cast("long")


def run_summary(runs: DataFrame) -> DataFrame:
    """One line per logged run with its runtime, newest first."""
    return runs.select(
        "forecast_run_id", "model_name", "run_timestamp", "data_as_of_month",
        "forecasting_periods", "status", "rows_inserted",
        runtime_seconds().alias("runtime_seconds"), "executed_by", "error_message",
    ).orderBy(F.col("run_timestamp").desc_nulls_first())


def run_health(runs: DataFrame) -> DataFrame:
    """Per day and model: run counts by outcome and row statistics."""
    return (runs.groupBy(F.to_date("run_timestamp").alias("run_date"), "model_name")
            .agg(F.count(F.lit(1)).alias("total_runs"),
                 F.count_if(F.col("status") == "completed").alias("successful_runs"),
                 F.count_if(F.col("status") == "failed").alias("failed_runs"),
                 F.avg("rows_inserted").alias("avg_rows_per_run"),
                 F.max("rows_inserted").alias("max_rows"),
                 F.min("rows_inserted").alias("min_rows"))
            .orderBy(F.col("run_date").desc_nulls_first(), F.col("model_name").asc_nulls_last()))
