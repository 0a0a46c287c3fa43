"""Physical plans keep to equi-joins and push filters into the scans."""

import contextlib
import io
import os

import pytest

from forecastry.plans import history_jobs, member_report, series_jobs

PURE_JOBS = [
    member_report.plan_member_forecast_report, series_jobs.series_bind, series_jobs.training_scope,
    series_jobs.seasonal_trend_forecast, series_jobs.member_level_forecast,
    series_jobs.series_gap_report, series_jobs.series_label_collisions,
    series_jobs.top_centres_by_open_gaps, series_jobs.forecast_time_grains,
    series_jobs.build_care_gap_mart, series_jobs.forward_fill_enrollment,
    history_jobs.forecast_latest, history_jobs.actual_plus_forecast, history_jobs.dq_suite,
    history_jobs.series_churn_between_runs, history_jobs.forecast_revisions,
    history_jobs.model_inventory, history_jobs.retrain_candidates, history_jobs.forecast_accuracy,
    history_jobs.rolling_origin_backtest, history_jobs.stalled_models,
    history_jobs.output_coverage_check, history_jobs.unknown_centre_facts,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_cartesian_or_nested_loop_joins(spark, tables_root, job):
    text = plan_text(job(spark, os.path.join(tables_root, "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_care_gap_rollup_pushes_filters_and_prunes_columns(spark, tables_root):
    text = plan_text(series_jobs.input_gaps_by_center(spark, os.path.join(tables_root, "sf0.001")))
    assert "LessThan(date,2025-03-01)" in text and "Not(EqualTo(dim_member_key,-1))" in text
    assert "measure_code" not in text and "loaded_at" not in text
