"""Training jobs: fit every enabled model (or one) and log each training.

All models of a batch are fitted in one Spark job keyed by
(model_name, series) and written as one model version, one partition per
model; each model then gets one training-log row.  The bound input is
checkpointed once because both the fit and the log statistics read it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..context import RunContext
from ..functions.sizing import bounded_collect
from ..operators import forecaster
from ..operators.registry import ModelSpec
from ..operators.series import scope_training
from ..session import fresh_work_dir, reuse
from ..sources.store import ForecastStore
from ..sources.tables import Tables
from .common import bound_series, enabled_specs, stored_tables

log = logging.getLogger(__name__)
MIN_POINTS = 12


def training_rows(store: ForecastStore, specs: list[ModelSpec], stats: dict, fqns: dict,
                  ctx: RunContext) -> list[tuple]:
    at = ctx.now()
    out = []
    for s in specs:
        if s.model_name not in fqns:
            continue
        n, first, last = stats.get(s.model_name, (0, None, None))
        out.append((s.model_name, fqns[s.model_name], at, "ACTIVE", schemas.MODEL_TYPE,
                    s.input_ref, s.series_colname, s.timestamp_colname, s.target_colname,
                    int(n), first, last, ctx.user, store.database, store.namespace))
    return out


def with_input_end(coefficients: DataFrame, bound: DataFrame, keys: tuple[str, ...] = ("model_name",)) -> DataFrame:
    """Coefficients with the greatest date of their model's whole input, which forecast runs log as their cutoff."""
    ends = bound.groupBy(*keys).agg(F.max("input_date").alias("input_end"))
    return coefficients.join(ends, list(keys))


def train(store: ForecastStore, t: Tables, specs: list[ModelSpec], ctx: RunContext,
          min_points: int = MIN_POINTS) -> DataFrame:
    """Fit ``specs`` on their scoped series, write one version, log each model.

    A model with no series in scope gets no version and no log row; the
    others are trained regardless.
    """
    spark = store.spark
    bound = reuse(bound_series(t, specs))
    coef = with_input_end(forecaster.fit_seasonal_trend(scope_training(bound, min_points)), bound)
    version = store.new_version()
    store.write_models(coef.withColumn("version", F.lit(version)))
    written = bounded_collect(store.read_version(version).select("model_name").distinct(), len(specs) + 1)
    trained = {r.model_name for r in written}
    for s in specs:
        if s.model_name not in trained:
            log.error("model %s has no series with at least %d rows; not trained",
                      s.model_name, min_points)
    stats = {r.model_name: (r.n, r.first, r.last) for r in bounded_collect(
        bound.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"),
                                        F.min("period").alias("first"),
                                        F.max("period").alias("last")), len(specs) + 1)}
    fqns = {m: store.fqn(m, version) for m in trained}
    rows = training_rows(store, specs, stats, fqns, ctx)
    logged = spark.createDataFrame(rows, schemas.FORECAST_TRAINING)
    if rows:
        store.append("forecast_training", logged)
    return logged


def model_coefficients(store: ForecastStore, model_name: str) -> DataFrame:
    fqn = store.current_fqn(model_name)
    if fqn is None:
        raise LookupError(f"model {model_name!r} has no trained version")
    return store.read_model(fqn)


def train_all_models(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                     ctx: RunContext | None = None) -> DataFrame:
    """Train every enabled model; returns the appended training-log rows."""
    store = ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir)
    t = stored_tables(store)
    return train(store, t, enabled_specs(t), ctx or RunContext())


def train_model(spark: SparkSession, tables_dir: str, model_name: str = "centre_open_gaps_fc",
                store_root: str | None = None, ctx: RunContext | None = None) -> DataFrame:
    """Train one enabled model chosen by name (ignoring case)."""
    store = ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir)
    t = stored_tables(store)
    return train(store, t, enabled_specs(t, model_name), ctx or RunContext())


def model_fit(spark: SparkSession, tables_dir: str, store_root: str | None = None,
              ctx: RunContext | None = None) -> DataFrame:
    """Fit and store every enabled model; one summary row per trained series."""
    store = ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir)
    t = stored_tables(store)
    logged = train(store, t, enabled_specs(t), ctx or RunContext())
    first = logged.first()  # all models of a training share its version
    version = first.forecast_model_fqn.rsplit("@", 1)[1] if first else ""
    return forecaster.fitted_summary(store.read_version(version))
