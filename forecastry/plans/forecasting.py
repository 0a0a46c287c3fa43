"""Forecast runs: predict from the current model version, append the batch,
log the run last.

A run id identifies one batch.  The batch is appended minus the rows whose
``forecast_id`` is already stored for that run, and the run row is written
only after the batch, so a run that stopped half-way is finished by running
it again under the same id, and a run already logged as completed adds
nothing.  A failure is logged as a failed run with its error and re-raised.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..context import RunContext
from ..functions.grains import add_periods_by
from ..functions.keys import ntz_literal
from ..functions.sizing import bounded_collect, sized_broadcast
from ..operators import forecaster
from ..operators.registry import ModelSpec
from ..operators.reports import LATEST_COLUMNS, OUTPUT_COLUMNS, latest_forecast
from ..operators.shaping import DEFAULT_SCALE, shape_predictions
from ..session import fresh_work_dir
from ..sources.store import ForecastStore, read_or_empty
from ..sources.tables import Tables
from .common import enabled_specs, registry, stored_tables
from .training import model_coefficients

log = logging.getLogger(__name__)
ERROR_CHARS = 500


def run_row(spec: ModelSpec, run_id: str, logged_at, cutoff, periods, status, rows, start, end,
            error, user) -> tuple:
    return (run_id, spec.model_name, logged_at, cutoff, int(periods), spec.time_grain,
            schemas.OUTPUT_TABLE_NAME, status, rows, start, end, error, user)


def error_text(e) -> str | None:
    text = str(e) if e is not None else ""
    return text[:ERROR_CHARS] or None


def record_failure(store: ForecastStore, spec: ModelSpec, ctx: RunContext, periods: int,
                   started_at: dt.datetime, error) -> DataFrame:
    """Append one failed run row; the batch, if any, stays hidden from reports."""
    now = ctx.now()
    row = run_row(spec, ctx.run_id, now, None, periods, "failed", None, started_at, now,
                  error_text(error), ctx.user)
    df = store.spark.createDataFrame([row], schemas.FORECAST_RUN)
    store.append("forecast_run", df)
    return df


def run_status(store: ForecastStore, run_id: str, model_name: str) -> set[str]:
    rows = bounded_collect(store.read("forecast_run").where(
        (F.col("forecast_run_id") == run_id) & (F.col("model_name") == model_name))
                           .select(F.lower("status").alias("s")).distinct(), 100)
    return {r.s for r in rows}


def stored_batch(store: ForecastStore, run_id: str, model_name: str) -> DataFrame:
    return store.read("forecast_output").where(
        (F.col("model_name") == model_name) & (F.col("forecast_run_id") == run_id))


def run_forecast(store: ForecastStore, t: Tables, spec: ModelSpec, ctx: RunContext,
                 periods: int | None = None, cutoff_source: tuple[str, str] | None = None,
                 level: float = forecaster.DEFAULT_LEVEL, scale: int = DEFAULT_SCALE,
                 predictor=forecaster.predict, cumulative: bool = False,
                 as_of: str = "input") -> DataFrame:
    """Forecast ``spec`` under run id ``ctx.run_id``; return the stored batch.

    Horizons below 1 and untrained models fail before anything is written.
    Re-running a completed run id changes nothing; a failed run id is not
    reused.  ``rows_inserted`` counts this run's batch, or with
    ``cumulative=True`` every stored history row.  The logged cutoff is the
    greatest date of the input that the model was trained on (``as_of="input"``),
    its last trained period (``as_of="training"``), or the greatest date in
    ``cutoff_source``, a table and one of its columns.
    """
    if as_of not in ("input", "training"):
        raise ValueError("as_of must be 'input' or 'training'")
    periods = spec.forecast_periods if periods is None else int(periods)
    if periods < 1:
        raise ValueError("forecast horizon must be at least 1")
    coef = model_coefficients(store, spec.model_name)
    status = run_status(store, ctx.run_id, spec.model_name)
    if "completed" in status:
        return stored_batch(store, ctx.run_id, spec.model_name)
    if "failed" in status:
        raise ValueError(f"run {ctx.run_id} was logged as failed; retry under a new run id")
    started = ctx.started_at or ctx.now()
    try:
        batch = shape_predictions(predictor(coef, periods, level), ctx.run_id, scale)
        rows = batch.count()
        done = stored_batch(store, ctx.run_id, spec.model_name).select("forecast_id")
        store.append("forecast_output", batch.join(done, "forecast_id", "left_anti"))
        if cumulative:
            rows = store.read("forecast_output").count()
        if cutoff_source is not None:
            cutoff = t[cutoff_source[0]].agg(F.max(F.to_date(cutoff_source[1]))).first()[0]
        else:
            cutoff = coef.agg(F.max("last_period" if as_of == "training" else "input_end")).first()[0]
    except Exception as e:
        record_failure(store, spec, ctx, periods, started, e)
        raise
    now = ctx.now()
    row = run_row(spec, ctx.run_id, now, cutoff, periods, "completed", rows, started, now, None,
                  ctx.user)
    store.append("forecast_run", store.spark.createDataFrame([row], schemas.FORECAST_RUN))
    return stored_batch(store, ctx.run_id, spec.model_name)


def resume_runs(store: ForecastStore, t: Tables, batches: DataFrame, ctx: RunContext) -> DataFrame:
    """Finish runs that wrote output but were never logged, all at once.

    ``batches`` holds the re-produced rows of each run to resume.  Rows whose
    forecast_id is already stored for the run are skipped; one completed
    run row per run is appended last, with rows_inserted = the batch size and
    a cutoff one grain before the batch's first forecast, so that an old batch
    never outranks newer runs.  Runs that already have any run row are left alone.
    """
    spark = store.spark
    logged = store.read("forecast_run").select("forecast_run_id").distinct()
    todo = batches.join(logged, "forecast_run_id", "left_anti").select(*OUTPUT_COLUMNS).distinct()
    # Every later step reads the batches, and they must not change once their rows are appended.
    path = os.path.join(fresh_work_dir(spark, "resumed"), "batches")
    todo.write.parquet(path)
    todo = spark.read.schema(schemas.FORECAST_OUTPUT).parquet(path)
    stored = store.read("forecast_output").select("forecast_run_id", "forecast_id")
    store.append("forecast_output", todo.join(stored, ["forecast_run_id", "forecast_id"], "left_anti"))
    now = ctx.now()
    grains = registry(t).select(F.lower("model_name").alias("_key"), F.lower(F.trim("time_grain")).alias("_grain"),
                                "time_grain")
    per_run = todo.groupBy("forecast_run_id", "model_name").agg(
        F.count(F.lit(1)).alias("rows_inserted"), F.min("forecast_date").alias("_first"),
        F.coalesce(F.max("horizon_periods"), F.lit(0)).alias("forecasting_periods"))
    run_rows = per_run.join(sized_broadcast(grains), F.lower("model_name") == F.col("_key"), "left").select(
        "forecast_run_id", "model_name", ntz_literal(now).alias("run_timestamp"),
        add_periods_by("_first", F.coalesce("_grain", F.lit("monthly")), F.lit(-1)).alias("data_as_of_month"),
        "forecasting_periods", F.coalesce("time_grain", F.lit("monthly")).alias("time_grain"),
        F.lit(schemas.OUTPUT_TABLE_NAME).alias("forecast_name"), F.lit("completed").alias("status"),
        "rows_inserted", ntz_literal(ctx.started_at).alias("start_timestamp"),
        ntz_literal(now).alias("end_timestamp"), F.lit(None).cast("string").alias("error_message"),
        F.lit(ctx.user).alias("executed_by"))
    store.append("forecast_run", run_rows)
    ids = todo.select("forecast_run_id").distinct()
    return store.read("forecast_output").join(ids, "forecast_run_id", "left_semi") \
        .select(*OUTPUT_COLUMNS).distinct()


def orphan_batches(output: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct output rows of run ids that have no run row at all."""
    return output.join(runs.select("forecast_run_id").distinct(), "forecast_run_id", "left_anti") \
        .select(*OUTPUT_COLUMNS).distinct()


# ---- jobs over a tables folder ------------------------------------------

def _store(spark, tables_dir, store_root):
    return ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir)


def forecast_model(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                   periods: int | None = None, store_root: str | None = None,
                   ctx: RunContext | None = None,
                   cutoff_source: tuple[str, str] | None = None) -> DataFrame:
    """Forecast the current stored version of the named model and log the run.

    Nothing is trained here: a model without a version in ``store_root`` fails
    with nothing written.  Without a name nothing is written and no row returned.
    ``periods`` replaces the registry's horizon for this run; ``cutoff_source``
    names the (table, date column) whose greatest date the run logs.
    """
    if model_name is None:
        return spark.createDataFrame([], schemas.FORECAST_OUTPUT).select(*OUTPUT_COLUMNS)
    store = _store(spark, tables_dir, store_root)
    t = stored_tables(store)
    return run_forecast(store, t, enabled_specs(t, model_name)[0], ctx or RunContext(), periods, cutoff_source)


def forecast_all_models(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        ctx: RunContext | None = None) -> DataFrame:
    """Forecast every enabled model from its stored version, each as a run of its own.

    A model that fails is logged as failed, leaves no rows here and does not
    stop the others.
    """
    store, ctx = _store(spark, tables_dir, store_root), ctx or RunContext()
    t = stored_tables(store)
    done = []
    for spec in enabled_specs(t):
        own = ctx.for_model(spec.model_name)
        try:
            run_forecast(store, t, spec, own)
            done.append(own.run_id)
        except LookupError as e:  # no stored version: nothing was logged yet
            record_failure(store, spec, own, spec.forecast_periods, own.started_at, e)
        except Exception:
            log.exception("forecast of model %s failed", spec.model_name)
    return store.read("forecast_output").where(F.col("forecast_run_id").isin(done)).select(*OUTPUT_COLUMNS)


def run_log(spark: SparkSession, tables_dir: str, model_name: str, store_root: str | None = None,
            ctx: RunContext | None = None,
            cutoff_source: tuple[str, str] | None = None) -> DataFrame:
    """Forecast a model's stored version; return the audit row appended after its batch."""
    ctx = ctx or RunContext()
    root = store_root or fresh_work_dir(spark, "store")
    forecast_model(spark, tables_dir, model_name, None, root, ctx, cutoff_source)
    return (ForecastStore(spark, root, base=tables_dir).read("forecast_run")
            .where(F.col("forecast_run_id") == ctx.run_id))


def record_failed_forecast_run(spark: SparkSession, tables_dir: str, model_name: str, error: str,
                               periods: int | None = None, store_root: str | None = None,
                               ctx: RunContext | None = None) -> DataFrame:
    """Log a failed forecast run of the named model with its error text."""
    ctx = ctx or RunContext()
    store = _store(spark, tables_dir, store_root)
    spec = enabled_specs(stored_tables(store), model_name)[0]
    return record_failure(store, spec, ctx,
                          periods or spec.forecast_periods, ctx.started_at, error)


def resume_forecast_run(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                        ctx: RunContext | None = None) -> DataFrame:
    """Finish every stored batch that has no run row, as if each ran once."""
    store = _store(spark, tables_dir, store_root)
    t = stored_tables(store)
    batches = orphan_batches(store.read("forecast_output"), store.read("forecast_run"))
    return resume_runs(store, t, batches, ctx or RunContext())


def compact_forecast_history(spark: SparkSession, tables_dir: str,
                             store_root: str | None = None) -> DataFrame:
    """Rewrite the history without repeated rows and make it current at once.

    Batches of today and yesterday are left to a later compaction, as runs may still write.
    """
    store = _store(spark, tables_dir, store_root)
    store.compact("forecast_output")
    return store.read("forecast_output")


def publish(latest: DataFrame, target: str, at: dt.datetime | None = None) -> str:
    """Write a full publication partitioned by model, then point readers at it."""
    spark = latest.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    name = f"publication_{at:%Y%m%d%H%M%S%f}"
    path = os.path.join(target, name)
    # Without rows there are no partition folders, so an empty publication is written plainly.
    writer = latest.write.mode("errorifexists")
    (writer if latest.isEmpty() else writer.partitionBy("model_name")).parquet(path)
    spark.createDataFrame([(name, at)], "publication string, published_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(os.path.join(target, "_current"))
    return path


def current_publication(spark: SparkSession, target: str) -> DataFrame:
    ptr = read_or_empty(spark, os.path.join(target, "_current"),
                        spark.createDataFrame([], "publication string, published_at timestamp_ntz").schema)
    rows = bounded_collect(ptr.agg(F.max(F.struct("published_at", "publication")).alias("p")), 1)
    p = rows[0].p if rows else None
    if p is None:
        raise LookupError(f"nothing published under {target}")
    # Declared types keep a model named 007 a string, though it is read from a folder name.
    types = {f.name: f for f in [*schemas.FORECAST_RUN, *schemas.FORECAST_OUTPUT]}
    return (spark.read.schema(StructType([types[c] for c in LATEST_COLUMNS]))
            .parquet(os.path.join(target, p.publication)).select(*LATEST_COLUMNS))


def publish_latest_forecasts(spark: SparkSession, tables_dir: str,
                             target: str | None = None) -> DataFrame:
    """Publish each model's latest forecast, replacing the previous publication."""
    store = _store(spark, tables_dir, None)
    target = target or fresh_work_dir(spark, "published")
    latest = latest_forecast(store.read("forecast_output"), store.read("forecast_run"))
    publish(latest, target)
    return current_publication(spark, target)
