"""Keep trained models up to date from newly loaded facts alone.

A load is all facts whose ``loaded_at`` falls in one calendar month.  Each load
is reduced to monthly sums per centre, and these are stored; a model's input
after a load is the sum of all loads up to it.  Members are remembered with the
first load that brought them, so one who is seen again counts once.  Facts of
earlier loads are never read again, and late facts correct the months they
belong to.

What a call stores counts only once the ledger names it, which is written last:
a call that stopped half-way is repeated as if it had never begun.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..context import RunContext
from ..functions.keys import ntz_literal
from ..operators import forecaster, inputs
from ..operators.series import bind_series, scope_training
from ..session import fresh_work_dir
from ..sources.store import ForecastStore, read_or_empty
from ..sources.tables import Tables
from .common import enabled_specs, stored_tables
from .series_jobs import FORECAST_COLUMNS
from .training import with_input_end

MONTH = {"gaps_by_centre": "gap_month", "utilization_by_centre": "visit_month"}
SUMS = {"gaps_by_centre": ["member_count", *inputs.GAP_SUMS], "utilization_by_centre": inputs.UTILIZATION_SUMS}
LEDGER = "load date, batch string"


class LoadedSums:
    """Monthly sums per centre and load under ``root``, with a ledger of the loads applied."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.root, name), self.spark.createDataFrame([], schema).schema)

    def ledger(self) -> DataFrame:
        return self._read("ledger", LEDGER).distinct()

    def _applied(self, name: str, schema: str) -> DataFrame:
        """Rows of finished calls only."""
        return self._read(name, f"{schema}, batch string").join(self.ledger().select("batch").distinct(), "batch", "left_semi").drop("batch")

    def members(self) -> DataFrame:
        return self._applied("members", "fqhc string, gap_month date, dim_member_key long")

    def sums(self, ref: str) -> DataFrame:
        return self._applied(ref, f"fqhc string, {MONTH[ref]} date, load date, " + ", ".join(f"{c} long" for c in SUMS[ref]))

    def add(self, name: str, rows: DataFrame, batch: str) -> None:
        rows.withColumn("batch", F.lit(batch)).write.mode("append").parquet(os.path.join(self.root, name))


def new_sums(t: Tables, state: LoadedSums, since: dt.date | None, until: dt.date | None, batch: str) -> dict[str, DataFrame]:
    """Store the sums of the loads from ``since`` to before ``until``; return them by input."""
    def loaded(facts: DataFrame) -> DataFrame:
        for day, keep in ((since, "loaded_at >= timestamp_ntz '{}'"), (until, "loaded_at < timestamp_ntz '{}'")):
            facts = facts if day is None else facts.where(keep.format(day))
        return facts.withColumn("load", F.trunc("loaded_at", "month"))

    gaps = inputs.attach_centre(loaded(inputs.gaps_facts(t["fact_care_gaps"])), t["dim_fqhc"], "dim_accountable_fqhc_key")
    gaps = gaps.withColumn("gap_month", F.trunc("date", "month"))
    keys = ["fqhc", "gap_month", "dim_member_key"]
    first = gaps.groupBy(*keys).agg(F.min("load").alias("load"))
    known = state.members().withColumnsRenamed({k: f"_{k}" for k in keys})
    state.add("members", first.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti"), batch)
    added = state.spark.read.parquet(os.path.join(state.root, "members")).where(F.col("batch") == batch)
    # New members join the sums as rows of their own, with nothing but a count.
    nothing = {c: F.lit(None).cast("long") for c in inputs.GAP_SUMS}
    gap_sums = gaps.groupBy("fqhc", "gap_month", "load").agg(F.lit(0).cast("long").alias("member_count"), *[F.sum(c).alias(c) for c in inputs.GAP_SUMS])
    counts = added.groupBy("fqhc", "gap_month", "load").agg(F.count(F.lit(1)).alias("member_count")).withColumns(nothing)
    state.add("gaps_by_centre", gap_sums.unionByName(counts), batch)
    state.add("utilization_by_centre", inputs.utilization_by_centre(loaded(t["fact_high_utilizer"]), t["dim_fqhc"], "load"), batch)
    return {ref: state.spark.read.parquet(os.path.join(state.root, ref)).where(F.col("batch") == batch).drop("batch") for ref in MONTH}


def inputs_after_loads(old: DataFrame, new: DataFrame, ref: str) -> DataFrame:
    """The input set after each load in ``new``, in the column ``after``."""
    loads = F.array(*[F.lit(r.load) for r in new.select("load").distinct().orderBy("load").collect()] or [F.lit(None).cast("date")])
    rows = old.withColumn("load", F.lit(None).cast("date")).unionByName(new)
    each = rows.withColumn("after", F.explode(F.filter(loads, lambda d: F.coalesce(d >= F.col("load"), d.isNotNull()))))
    return each.groupBy("after", "fqhc", MONTH[ref]).agg(*[F.sum(c).alias(c) for c in SUMS[ref]])


def update_models(store: ForecastStore, t: Tables, ctx: RunContext, until: dt.date | None = None, min_points: int = 12) -> DataFrame:
    """Apply all loads not yet applied, those before ``until`` at most; return the training-log rows added.

    Each model gets a new version for every load that brought facts of its input, equal to one trained on all facts
    loaded so far.
    """
    spark, state = store.spark, LoadedSums(store.spark, store.path("loaded_sums"))
    last = state.ledger().agg(F.max("load")).first()[0]
    since = None if last is None else (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    batch = store.new_version()
    old = {ref: state.sums(ref) for ref in MONTH}
    new = new_sums(t, state, since, until, batch)
    specs = [s for s in enabled_specs(t) if s.input_ref in MONTH]
    bound = bind_series(specs, {ref: inputs_after_loads(old[ref], new[ref], ref) for ref in {s.input_ref for s in specs}}, keep=("after",))
    # Both the fit and the log read these small sums.
    path = os.path.join(fresh_work_dir(spark, "inputs_after_loads"), "rows")
    bound.withColumn("version", F.concat(F.lit(batch + "_"), F.date_format("after", "yyyyMM"))).write.parquet(path)
    bound = spark.read.parquet(path)
    keys = ("version", "model_name", "series")
    # A version holds a few rows per centre, so one file each will do.
    fitted = forecaster.fit_seasonal_trend(scope_training(bound, min_points, keys), keys)
    store.write_models(with_input_end(fitted, bound, keys[:2]).repartition("version"))

    columns = ["model_name", "input_ref", "series_colname", "timestamp_colname", "target_colname"]
    about = spark.createDataFrame([tuple(getattr(s, c) for c in columns) for s in specs], ", ".join(f"{c} string" for c in columns))
    stats = bound.groupBy("version", "model_name").agg(
        F.count(F.lit(1)).alias("training_rows"), F.min("period").alias("training_start_date"), F.max("period").alias("training_end_date"))
    trained = spark.read.schema("version string, model_name string").parquet(store.path("models")).where(
        F.col("version").startswith(batch)).distinct() if not bound.isEmpty() else stats.select("version", "model_name")
    logged = stats.join(trained, ["version", "model_name"]).join(about, "model_name").select(
        "model_name", F.concat(F.lit(f"{store.database}.{store.namespace}."), "model_name", F.lit("@"), "version").alias("forecast_model_fqn"),
        ntz_literal(ctx.now()).alias("training_timestamp"), F.lit("ACTIVE").alias("model_status"), F.lit(schemas.MODEL_TYPE).alias("model_type"),
        *columns[1:], "training_rows", "training_start_date", "training_end_date", F.lit(ctx.user).alias("created_by"),
        F.lit(store.database).alias("model_database"), F.lit(store.namespace).alias("model_schema"))
    store.append("forecast_training", logged)
    loads = new["gaps_by_centre"].select("load").union(new["utilization_by_centre"].select("load")).distinct()
    loads.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(os.path.join(state.root, "ledger"))
    return logged


def update_models_from_new_facts(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                                 ctx: RunContext | None = None, until: dt.date | None = None) -> DataFrame:
    """Apply new loads to the stored models, then forecast from their current versions."""
    store = ForecastStore(spark, store_root or fresh_work_dir(spark, "store"), base=tables_dir)
    t = stored_tables(store)
    update_models(store, t, ctx or RunContext(), until)
    periods = {s.model_name: s.forecast_periods for s in enabled_specs(t) if s.input_ref in MONTH}
    current = store.current_models().where(F.col("model_name").isin(list(periods)))
    return forecaster.predict(current, periods).select(*FORECAST_COLUMNS)
