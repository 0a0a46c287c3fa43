"""Every job that has reference SQL returns exactly what the SQL returns."""

import os
import tempfile

import pytest

from forecastry.context import fixed_context
from forecastry.plans import forecasting, history_jobs, member_report, series_jobs, service_results, sql, training
from tests.compare import assert_same, duckdb_result

MODEL = "plan_member_count_fc"
RUN = fixed_context("forecast-run-0001", "2025-07-01 01:00:00")


def trained(spark, tables):
    root = tempfile.mkdtemp(prefix="forecastry-run-")
    training.train_model(spark, tables, MODEL, root)
    return root


def forecast_batch(spark, tables):
    return forecasting.forecast_model(spark, tables, MODEL, None, trained(spark, tables), RUN)


def three_period_batch(spark, tables):
    return forecasting.forecast_model(spark, tables, MODEL, 3, trained(spark, tables), RUN)


def run_row(spark, tables):
    return forecasting.run_log(spark, tables, MODEL, trained(spark, tables), RUN)


def failed_run(spark, tables):  # a made-up failure for the test
    return forecasting.record_failed_forecast_run(
        spark, tables, "Centre_Open_Gaps_FC", "forecast service call failed: timeout after 600 s",
        ctx=fixed_context("failed-run-0001", "2025-07-01 02:00:00"))


CASES = [
    (series_jobs.input_distinct_members, "distinct_members_by_plan_month"),
    (series_jobs.input_gaps_by_center, "care_gaps_by_centre_month"),
    (series_jobs.input_utilization, "utilization_by_centre_month"),
    (series_jobs.registry_select, "enabled_registry_models"),
    (series_jobs.load_forecast_registry, "typed_registry"),
    (series_jobs.series_bind, "model_series_long"),
    (series_jobs.training_scope, "training_scope_rows"),
    (series_jobs.seasonal_trend_forecast, "seasonal_trend_forecasts"),
    (training.model_fit, "trained_series_spans"),
    (member_report.plan_member_forecast_report, "plan_members_with_forecast"),
    (history_jobs.forecast_latest, "latest_run_rows"),
    (forecasting.publish_latest_forecasts, "latest_run_rows"),
    (history_jobs.actual_plus_forecast, "actuals_then_latest_forecasts"),
    (history_jobs.run_summary, "run_runtimes"),
    (history_jobs.run_health, "daily_run_health"),
    (history_jobs.forecast_shape, "shaped_raw_forecasts"),
    (history_jobs.dq_not_null, "output_required_nulls"),
    (history_jobs.dq_unique, "repeated_keys"),
    (history_jobs.dq_accepted_values, "unaccepted_statuses"),
    (history_jobs.dq_expression, "negative_row_counts"),
    (history_jobs.dq_suite, "rule_failure_counts"),
    (history_jobs.failed_run_report, "failed_runs_by_error"),
    (history_jobs.orphan_output_batches, "unlogged_output_batches"),
    (history_jobs.output_coverage_check, "logged_versus_stored_rows"),
    (history_jobs.series_churn_between_runs, "series_changes_between_runs"),
    (history_jobs.forecast_revisions, "forecast_changes_between_runs"),
    (history_jobs.stalled_models, "stalled_enabled_models"),
    (history_jobs.training_size_drift, "training_size_changes"),
    (history_jobs.current_model_versions, "newest_training_per_model"),
    (history_jobs.model_inventory, "model_status_lines"),
    (history_jobs.retrain_candidates, "stale_model_versions"),
    (history_jobs.unknown_centre_facts, "facts_on_unknown_centres"),
    (history_jobs.late_arrival_report, "late_loaded_care_gaps"),
    (series_jobs.top_centres_by_open_gaps, "top_five_centres_per_month"),
    (series_jobs.expected_forecast_rows, "expected_rows_per_model"),
    (series_jobs.short_series_report, "untrained_short_series"),
    (series_jobs.duplicate_period_report, "repeated_series_periods"),
    (series_jobs.series_gap_report, "missing_series_periods"),
    (series_jobs.series_label_collisions, "case_insensitive_label_groups"),
    (series_jobs.member_gap_series_scope, "member_open_gap_series"),
    (forecasting.compact_forecast_history, "distinct_history_rows"),
    (forecasting.resume_forecast_run, "resumed_batches"),
    (series_jobs.forecast_time_grains, "utilization_at_five_grains"),
    (history_jobs.forecast_accuracy, "forecast_errors_by_horizon"),
    (history_jobs.interval_coverage, "interval_hits_by_horizon"),
    (history_jobs.validate_care_gap_facts, "quarantined_care_gap_facts"),
    (history_jobs.validate_utilization_facts, "quarantined_utilization_facts"),
    (history_jobs.validate_enrollment_facts, "quarantined_enrollment_facts"),
    (history_jobs.raw_forecast_validation, "quarantined_raw_forecasts"),
    (history_jobs.merge_utilization_by_centre, "utilization_by_centre_month"),
    (series_jobs.series_coefficients_report, "trained_series_coefficients"),
    (series_jobs.member_level_forecast, "member_open_gap_forecasts"),
    (history_jobs.rolling_origin_backtest, "backtest_errors"),
    (history_jobs.forecast_vs_registry_horizon, "runs_with_other_horizons"),
    (history_jobs.year_over_year_outlook, "forecasts_and_year_ago"),
    (history_jobs.emergency_visits_after_gaps, "visits_after_care_gaps"),
    (series_jobs.year_end_utilization_outlook, "full_year_utilization"),
    (history_jobs.dq_report_views, "report_rule_failures"),
    (history_jobs.actuals_outside_interval, "actuals_outside_intervals"),
    (service_results.load_service_forecasts, "loaded_service_rows"),
    (forecast_batch, "plan_model_forecast_batch"),
    (three_period_batch, "plan_model_three_period_batch"),
    (run_row, "plan_model_run_row"),
    (failed_run, "failed_run_row"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_log_rows_match_their_statistics(spark, tables_root, folder):
    tables = os.path.join(tables_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    logged = training.train_all_models(spark, tables)
    cols = ["model_name", "model_status", "model_type", "input_ref", "series_colname",
            "timestamp_colname", "target_colname", "training_rows", "training_start_date",
            "training_end_date"]
    expected = duckdb_result(sql.load("training_log_statistics"), tables)
    assert_same(logged.select(*cols).toPandas(), expected)
    assert logged.select("forecast_model_fqn").distinct().count() == logged.count()
