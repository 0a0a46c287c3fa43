"""Training, forecast runs, retries, failures and restarts against one store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.context import fixed_context
from forecastry.operators import forecaster
from forecastry.plans import forecasting, training
from forecastry.plans.common import enabled_specs
from forecastry.sources.store import ForecastStore, today
from forecastry.sources.tables import Tables

MODEL = "plan_member_count_fc"


@pytest.fixture()
def setup(spark, tables_root, work_dir):
    base = os.path.join(tables_root, "sf0.001")
    t = Tables(spark, base)
    store = ForecastStore(spark, os.path.join(work_dir, "store"), base=base)
    spec = enabled_specs(t, MODEL)[0]
    logged = training.train(store, t, [spec], fixed_context("train-1", "2025-07-01 00:00:00")).collect()
    return t, store, spec, logged


def run_rows(store, run_id):
    return store.read("forecast_run").where(F.col("forecast_run_id") == run_id).collect()


def out_rows(store, run_id):
    return store.read("forecast_output").where(F.col("forecast_run_id") == run_id).count()


def test_two_runs_append_and_log_their_own_rows(setup):
    t, store, spec, logged = setup
    assert len(logged) == 1 and logged[0].model_status == "ACTIVE"
    a = forecasting.run_forecast(store, t, spec, fixed_context("run-a", "2025-07-02 00:00:00")).count()
    b = forecasting.run_forecast(store, t, spec, fixed_context("run-b", "2025-07-03 00:00:00")).count()
    assert a == b > 0 and a % 12 == 0
    assert out_rows(store, "run-a") == a and out_rows(store, "run-b") == b
    ra, rb = run_rows(store, "run-a"), run_rows(store, "run-b")
    assert [r.rows_inserted for r in ra] == [a] and [r.rows_inserted for r in rb] == [b]
    assert ra[0].status == "completed" and ra[0].forecasting_periods == 12
    assert ra[0].data_as_of_month is not None


def test_retrying_a_completed_run_changes_nothing(setup):
    t, store, spec, _ = setup
    ctx = fixed_context("run-r", "2025-07-02 00:00:00")
    n = forecasting.run_forecast(store, t, spec, ctx).count()
    forecasting.run_forecast(store, t, spec, ctx)
    assert out_rows(store, "run-r") == n and len(run_rows(store, "run-r")) == 1


def test_retrain_makes_a_new_current_version_and_keeps_the_old(setup):
    t, store, spec, logged = setup
    old = logged[0].forecast_model_fqn
    new = training.train(store, t, [spec], fixed_context("train-2", "2025-08-01 00:00:00")).collect()
    assert new[0].forecast_model_fqn != old
    assert store.current_fqn(MODEL) == new[0].forecast_model_fqn
    assert store.read_model(old).count() == store.read_model(new[0].forecast_model_fqn).count() > 0


def test_failed_run_is_logged_and_raised(setup):
    t, store, spec, _ = setup

    def broken(*args, **kwargs):  # a made-up failure for the test
        raise RuntimeError("fit diverged\nsecond line")

    ctx = fixed_context("run-f", "2025-07-04 00:00:00")
    with pytest.raises(RuntimeError):
        forecasting.run_forecast(store, t, spec, ctx, predictor=broken)
    rows = run_rows(store, "run-f")
    assert len(rows) == 1 and rows[0].status == "failed" and rows[0].rows_inserted is None
    assert rows[0].error_message.startswith("fit diverged") and rows[0].data_as_of_month is None
    assert out_rows(store, "run-f") == 0
    with pytest.raises(ValueError):
        forecasting.run_forecast(store, t, spec, ctx)


def test_error_text_is_cut_to_500_characters(setup):
    t, store, spec, _ = setup
    ctx = fixed_context("run-long", "2025-07-04 00:00:00")
    forecasting.record_failure(store, spec, ctx, 12, ctx.started_at, "x" * 2000)
    assert len(run_rows(store, "run-long")[0].error_message) == 500


def test_horizon_override_and_bad_horizon(setup):
    t, store, spec, _ = setup
    n12 = forecasting.run_forecast(store, t, spec, fixed_context("run-12", "2025-07-02 00:00:00")).count()
    n3 = forecasting.run_forecast(store, t, spec, fixed_context("run-3", "2025-07-02 00:00:00"),
                                  periods=3).count()
    assert n3 * 4 == n12
    assert run_rows(store, "run-3")[0].forecasting_periods == 3
    with pytest.raises(ValueError):
        forecasting.run_forecast(store, t, spec, fixed_context("run-0", "2025-07-02 00:00:00"), periods=0)
    assert not run_rows(store, "run-0") and out_rows(store, "run-0") == 0


def test_resume_finishes_an_unlogged_batch_once(setup):
    t, store, spec, _ = setup
    coef = training.model_coefficients(store, MODEL)
    from forecastry.operators.shaping import shape_predictions
    batch = shape_predictions(forecaster.predict(coef, 12), "run-crash")
    part = batch.where(F.col("horizon_periods") <= 5)
    store.append("forecast_output", part)  # the run stopped after writing part of its batch
    n = batch.count()
    ctx = fixed_context("resume", "2025-07-05 00:00:00")
    got = forecasting.resume_runs(store, t, batch, ctx)
    assert got.count() == n == out_rows(store, "run-crash")
    runs = run_rows(store, "run-crash")
    assert len(runs) == 1 and runs[0].rows_inserted == n and runs[0].status == "completed"
    forecasting.resume_runs(store, t, batch, ctx)
    assert out_rows(store, "run-crash") == n and len(run_rows(store, "run-crash")) == 1


def test_unknown_or_untrained_models_fail_before_writing(spark, tables_root, work_dir):
    base = os.path.join(tables_root, "sf0.001")
    t = Tables(spark, base)
    with pytest.raises(LookupError):
        enabled_specs(t, "no_such_model")
    with pytest.raises(LookupError):
        enabled_specs(t, "centre_readmissions_fc")
    store = ForecastStore(spark, os.path.join(work_dir, "s"), base=base)
    spec = enabled_specs(t, MODEL)[0]
    with pytest.raises(LookupError):
        forecasting.run_forecast(store, t, spec, fixed_context("run-x"))
    assert not run_rows(store, "run-x")


def test_compaction_keeps_each_distinct_row_once(spark, tables_root, work_dir):
    base = os.path.join(tables_root, "sf0.01")
    store = ForecastStore(spark, os.path.join(work_dir, "s"), base=base)
    before = store.read("forecast_output")
    distinct_before = before.distinct().count()
    assert before.count() > distinct_before
    forecasting.compact_forecast_history(spark, base, store.root)
    after = store.read("forecast_output")
    assert after.count() == distinct_before == after.distinct().count()
    assert after.exceptAll(before.distinct()).count() == 0


def test_publication_swaps_whole(spark, tables_root, work_dir):
    base = os.path.join(tables_root, "sf0.001")
    target = os.path.join(work_dir, "pub")
    store = ForecastStore(spark, os.path.join(work_dir, "s"), base=base)
    from forecastry.operators.reports import latest_forecast
    latest = latest_forecast(store.read("forecast_output"), store.read("forecast_run"))
    some_model = latest.select("model_name").first().model_name
    first = forecasting.publish(latest.where(F.col("model_name") != some_model), target)
    forecasting.publish(latest, target)
    current = forecasting.current_publication(spark, target)
    assert current.count() == latest.count()
    assert spark.read.parquet(first).count() < latest.count()


def test_cumulative_count_and_training_cutoff(spark, tables_root, work_dir):
    base = os.path.join(tables_root, "sf0.001")
    t = Tables(spark, base)
    store = ForecastStore(spark, os.path.join(work_dir, "s"))  # no earlier history
    spec = enabled_specs(t, MODEL)[0]
    training.train(store, t, [spec], fixed_context("train-1", "2025-07-01 00:00:00"))
    a = forecasting.run_forecast(store, t, spec, fixed_context("c-1"), periods=3, cumulative=True,
                                 as_of="training").count()
    forecasting.run_forecast(store, t, spec, fixed_context("c-2"), periods=3, cumulative=True)
    assert run_rows(store, "c-1")[0].rows_inserted == a
    assert run_rows(store, "c-2")[0].rows_inserted == 2 * a
    last = training.model_coefficients(store, MODEL).agg(F.max("last_period")).first()[0]
    assert run_rows(store, "c-1")[0].data_as_of_month == last


def test_train_once_then_forecast_two_models_twice(spark, tables_root, work_dir):
    base, root = os.path.join(tables_root, "sf0.001"), os.path.join(work_dir, "s")
    names = [MODEL, "centre_open_gaps_fc"]
    with pytest.raises(LookupError):
        forecasting.forecast_model(spark, base, MODEL, store_root=root)
    training.train_all_models(spark, base, root)
    own = ForecastStore(spark, root)
    for name in names * 2:
        batch = forecasting.forecast_model(spark, base, name, 3, root)
        assert {r.horizon_periods for r in batch.collect()} == {1, 2, 3}
    runs = own.read("forecast_run").collect()
    assert len({r.forecast_run_id for r in runs}) == 4 and {r.forecasting_periods for r in runs} == {3}
    assert own.read("forecast_output").select("forecast_run_id").distinct().count() == 4
    assert own.read("forecast_training").groupBy("model_name").count().where("count > 1").isEmpty()
    assert forecasting.forecast_model(spark, base, None, store_root=root).isEmpty()
    assert own.read("forecast_run").count() == 4


def test_logged_cutoff_from_another_table(spark, tables_root, work_dir):
    base, root = os.path.join(tables_root, "sf0.001"), os.path.join(work_dir, "s")
    training.train_model(spark, base, MODEL, root)
    row = forecasting.run_log(spark, base, MODEL, root, cutoff_source=("fact_high_utilizer", "visit_date")).first()
    latest = Tables(spark, base)["fact_high_utilizer"].agg(F.max("visit_date")).first()[0]
    assert str(row.data_as_of_month) == str(latest)[:10]


def test_compaction_leaves_newer_batches_alone(setup):
    t, store, spec, _ = setup
    forecasting.run_forecast(store, t, spec, fixed_context("before"))
    store.append("forecast_output", forecasting.stored_batch(store, "before", MODEL))  # a retried batch
    n = out_rows(store, "before")
    store.compact("forecast_output")  # leaves today's rows to a later one
    assert out_rows(store, "before") == n > 0
    store.compact("forecast_output", today() + dt.timedelta(days=1))
    assert out_rows(store, "before") == n // 2
    everything = store.read("forecast_output")
    assert everything.count() == everything.distinct().count()
    store.compact("forecast_output")  # an earlier day changes nothing
    assert store.read("forecast_output").count() == everything.count()


def test_model_of_a_new_input_table_and_a_dotted_name(spark, work_dir):
    # Registry and series are made up for the test.
    base = os.path.join(work_dir, "tables")
    months = [(f"site {s}", f"202{y}-{m:02d}-01", float(10 * s + m)) for s in (1, 2) for y in (3, 4) for m in range(1, 13)]
    spark.createDataFrame(months, "site string, month string, visits double").selectExpr(
        "site", "cast(month as date) as month", "visits").write.parquet(os.path.join(base, "site_visits.parquet"))
    spark.createDataFrame([("site.visits", "site_visits", "site", "month", "visits", 2, "monthly", True),
                           ("seen", "visits_view", "site", "month", "visits", 2, "monthly", True)],
                          "model_name string, input_ref string, series_colname string, timestamp_colname string, "
                          "target_colname string, forecast_periods int, time_grain string, enabled boolean"
                          ).selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                                         for f in schemas.TABLES["forecast_registry"]]
                                       ).write.parquet(os.path.join(base, "forecast_registry.parquet"))
    spark.read.parquet(os.path.join(base, "site_visits.parquet")).createOrReplaceTempView("visits_view")
    root = os.path.join(work_dir, "s")
    training.train_all_models(spark, base, root)
    found = forecasting.forecast_all_models(spark, base, root).groupBy("model_name").count().collect()
    assert {r.model_name: r["count"] for r in found} == {"site.visits": 4, "seen": 4}
