"""Jobs over the forecast history: reports, data quality, diagnostics,
accuracy and fact validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import accuracy as acc
from ..operators import approx, diagnostics as diag, inputs, late_data, outlook, quality, reports, validation
from ..operators.series import scope_training
from ..operators.shaping import DEFAULT_SCALE, shape_raw_forecast
from ..session import fresh_work_dir, reuse
from ..sources.tables import Tables
from .common import bound_series, enabled_models_frame, enabled_specs, registry

AS_OF = dt.datetime(2025, 7, 1)


def _t(spark, tables_dir) -> Tables:
    return Tables(spark, tables_dir)


# ---- reports -------------------------------------------------------------

def forecast_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.latest_forecast(t["forecast_output"], t["forecast_run"])


def actual_plus_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    specs = enabled_specs(t)
    latest = reports.latest_forecast(t["forecast_output"], t["forecast_run"])
    # The bound series feed both the actuals and the per-model cutoffs; they
    # are an aggregate (models x series x periods), small at any data size.
    bound = reuse(bound_series(t, specs))
    return reports.actual_plus_forecast(bound, latest, enabled_models_frame(spark, specs))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_summary(_t(spark, tables_dir)["forecast_run"])


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_health(_t(spark, tables_dir)["forecast_run"])


def forecast_shape(spark: SparkSession, tables_dir: str, scale: int = DEFAULT_SCALE) -> DataFrame:
    return shape_raw_forecast(_t(spark, tables_dir)["raw_forecast"], scale)


# ---- data quality ----------------------------------------------------------

def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per history row and required column that is NULL there, in one scan."""
    required = ["forecast_id", "forecast_run_id", "model_name", "series", "forecast_date",
                "horizon_periods", "yhat"]
    return quality.missing_values(_t(spark, tables_dir)["forecast_output"], required).select(
        F.concat(F.lit("not_null:"), "column_name").alias("rule"), "forecast_id", "forecast_run_id", "series")


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    a = quality.unique(t["forecast_output"], "forecast_id").select(
        F.lit("forecast_output").alias("table_name"), F.col("forecast_id").alias("value"), "occurrences")
    b = quality.unique(t["forecast_run"], "forecast_run_id").select(
        F.lit("forecast_run").alias("table_name"), F.col("forecast_run_id").alias("value"), "occurrences")
    return a.unionByName(b)


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    a = quality.accepted_values(t["forecast_run"], "status", schemas.RUN_STATUSES).select(
        F.lit("forecast_run").alias("table_name"), F.lit("status").alias("column_name"),
        F.col("status").alias("value"), F.col("forecast_run_id").alias("row_id"))
    b = quality.accepted_values(t["forecast_training"], "model_status", ("ACTIVE",)).select(
        F.lit("forecast_training").alias("table_name"), F.lit("model_status").alias("column_name"),
        F.col("model_status").alias("value"), F.col("forecast_model_fqn").alias("row_id"))
    return a.unionByName(b)


def dq_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expression_is_true(_t(spark, tables_dir)["forecast_run"], "rows_inserted >= 0")


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.run_suite({n: t[n] for n in ("forecast_output", "forecast_run", "forecast_training")})


def dq_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every rule on the training inputs and reports, each read once for all its row rules."""
    reports_by_name = {
        "actual_plus_forecast": actual_plus_forecast(spark, tables_dir),
        "forecast_latest": forecast_latest(spark, tables_dir),
        "run_summary": run_summary(spark, tables_dir),
        "run_health": run_health(spark, tables_dir),
        "input_distinct_members": inputs.distinct_members(_t(spark, tables_dir)["fact_care_gap_ff"]),
        "input_gaps_by_center": inputs.find_input(_t(spark, tables_dir), "gaps_by_centre"),
        "input_utilization": inputs.find_input(_t(spark, tables_dir), "utilization_by_centre"),
    }
    return quality.run_suite(reports_by_name, quality.report_rules()).withColumnRenamed("table_name", "view_name")


# ---- diagnostics -------------------------------------------------------------

def failed_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.failed_runs(_t(spark, tables_dir)["forecast_run"])


def orphan_output_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.orphan_batches(t["forecast_output"], t["forecast_run"])


def output_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.output_coverage(t["forecast_run"], t["forecast_output"])


def series_churn_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.series_churn(t["forecast_output"], t["forecast_run"])


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.forecast_revisions(t["forecast_output"], t["forecast_run"])


def stalled_models(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                   max_age_days: int = 35) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.stalled_models(registry(t), t["forecast_run"], as_of, max_age_days)


def forecast_vs_registry_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-off horizons: runs logged with another horizon than the registry's."""
    t = _t(spark, tables_dir)
    return diag.changed_horizons(t["forecast_run"], registry(t))


def training_size_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.training_size_drift(_t(spark, tables_dir)["forecast_training"])


def current_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.current_versions(_t(spark, tables_dir)["forecast_training"])


def model_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return diag.model_inventory(t["forecast_registry"], t["forecast_training"], t["forecast_run"])


def retrain_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    gaps = inputs.gaps_facts(t["fact_care_gaps"])
    util = t["fact_high_utilizer"].where(F.col("visit_date").isNotNull())
    return diag.retrain_candidates(enabled_specs(t), t["forecast_training"], gaps, util)


def unknown_centre_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    a = diag.unknown_centres(t["fact_care_gaps"], t["dim_fqhc"], "dim_accountable_fqhc_key", "date",
                             "care_gaps")
    b = diag.unknown_centres(t["fact_high_utilizer"], t["dim_fqhc"], "dim_fqhc_key", "visit_date",
                             "utilization")
    return a.unionByName(b)


def late_arrival_report(spark: SparkSession, tables_dir: str, grace_days: int = 30) -> DataFrame:
    return diag.late_arrivals(_t(spark, tables_dir)["fact_care_gaps"], grace_days)


# ---- accuracy ------------------------------------------------------------------

def _matched(t: Tables) -> DataFrame:
    specs = enabled_specs(t)
    return acc.matched_forecasts(t["forecast_output"], bound_series(t, specs),
                                 enabled_models_frame(t.spark, specs))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.accuracy(_matched(_t(spark, tables_dir)))


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.coverage(_matched(_t(spark, tables_dir)))


def approx_forecast_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.error_quantiles(_matched(_t(spark, tables_dir)))


def actuals_outside_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual months: actuals that the last forecast before them had not expected."""
    t = _t(spark, tables_dir)
    specs = enabled_specs(t)
    return acc.outside_interval(t["forecast_output"], t["forecast_run"], bound_series(t, specs), enabled_models_frame(spark, specs))


def year_over_year_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecasts beside the same months a year earlier."""
    t = _t(spark, tables_dir)
    specs = enabled_specs(t)
    return outlook.year_over_year(forecast_latest(spark, tables_dir), bound_series(t, specs), enabled_models_frame(spark, specs))


def emergency_visits_after_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in the three months after care gaps were open, and after they were closed."""
    t = _t(spark, tables_dir)
    return outlook.visits_after_gaps(t["fact_care_gaps"], t["fact_high_utilizer"])


def late_data_forecast_impact(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2024, 4, 1),
                              months: int = 12) -> DataFrame:
    """Forecasts possible at past month starts, beside those from all facts known today."""
    t = _t(spark, tables_dir)
    starts = [dt.date(first.year + (first.month + i - 1) // 12, (first.month + i - 1) % 12 + 1, 1) for i in range(months)]
    return late_data.forecasts_then_and_now(late_data.past_states(t["fact_care_gaps"], t["dim_fqhc"], starts))


def rolling_origin_backtest(spark: SparkSession, tables_dir: str, origins: int = 6,
                            horizon: int = 3) -> DataFrame:
    t = _t(spark, tables_dir)
    return acc.backtest(scope_training(bound_series(t, enabled_specs(t))), origins, horizon)


def approx_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_members(_t(spark, tables_dir)["fact_care_gap_ff"])


def approx_run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.run_duration_quantiles(_t(spark, tables_dir)["forecast_run"])


# ---- validation ------------------------------------------------------------------

def quarantine(checked: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Write all rows once, parted into clean and quarantined ones; return the quarantine."""
    return validation.written_apart(checked, target).where(~F.col("clean")).select(*columns)


def validate_care_gap_facts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    checked = validation.care_gap_reasons(t["fact_care_gaps"], t["dim_fqhc"])
    return quarantine(checked, target or fresh_work_dir(spark, "care_gap_facts"),
                      ["dim_member_key", "date", "dim_accountable_fqhc_key", "loaded_at", "reason"])


def validate_utilization_facts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    t = _t(spark, tables_dir)
    checked = validation.utilization_reasons(t["fact_high_utilizer"], t["dim_fqhc"])
    return quarantine(checked, target or fresh_work_dir(spark, "utilization_facts"),
                      ["dim_member_key", "visit_date", "dim_fqhc_key", "loaded_at", "reason"])


def validate_enrollment_facts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    checked = validation.enrollment_reasons(_t(spark, tables_dir)["fact_care_gap_ff"])
    return quarantine(checked, target or fresh_work_dir(spark, "enrollment_facts"),
                      ["vb_report_month", "health_plan", "dim_member_key", "reason"])


def raw_forecast_validation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    checked = validation.raw_forecast_reasons(_t(spark, tables_dir)["raw_forecast"])
    return quarantine(checked, target or fresh_work_dir(spark, "raw_forecast"),
                      ["request_id", "model_name", "series", "ts", "reason"])


def merge_utilization_by_centre(spark: SparkSession, tables_dir: str,
                                rollup_root: str | None = None) -> DataFrame:
    """Merge every daily load of utilization facts into a stored monthly rollup."""
    from ..streaming.merges import UtilizationRollup
    t = _t(spark, tables_dir)
    rollup = UtilizationRollup(spark, rollup_root or fresh_work_dir(spark, "utilization_rollup"))
    return rollup.merge(t["fact_high_utilizer"], t["dim_fqhc"])
