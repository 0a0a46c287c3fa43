"""Operational checks over the forecast history and the training input.

Everything here is a grouped aggregation or a window over keys with many
groups; per-model windows run over one row per run, never over forecast
rows, so the largest group stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grains import GRAINS
from ..functions.keys import first_line, ntz_literal
from ..functions.sizing import sized_broadcast
from .registry import enabled_flag


# ---- training input --------------------------------------------------

def short_series(bound: DataFrame, min_points: int = 12) -> DataFrame:
    """Series kept out of training: too few rows, or a NULL series label."""
    g = bound.groupBy("model_name", "series").agg(
        F.count(F.lit(1)).alias("rows"), F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))
    return g.where(F.col("series").isNull() | (F.col("rows") < min_points)) \
        .select("model_name", "series", "rows", "first_period", "last_period")


def duplicate_periods(bound: DataFrame) -> DataFrame:
    """(model, series, period) present in two or more rows."""
    return (bound.where(F.col("series").isNotNull() & F.col("period").isNotNull())
            .groupBy("model_name", "series", "period")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("value").alias("distinct_values"))
            .where(F.col("occurrences") > 1))


def _step(grain: str) -> F.Column:
    months = {"monthly": 1, "quarterly": 3, "yearly": 12}
    days = {"daily": 1, "weekly": 7}
    if grain in months:
        return F.make_interval(F.lit(0), F.lit(months[grain]))
    return F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days[grain]))


def missing_periods(scoped: DataFrame) -> DataFrame:
    """Periods at the model's grain strictly inside a series' span with no row."""
    present = scoped.where(F.col("period").isNotNull()).select(
        "model_name", "series", "period", "time_grain").distinct()
    span = present.groupBy("model_name", "series", "time_grain").agg(
        F.min("period").alias("first"), F.max("period").alias("last"))
    expected = None
    for g in GRAINS:
        seq = F.sequence(F.col("first"), F.col("last"), _step(g))
        expected = F.when(F.col("time_grain") == g, seq) if expected is None \
            else expected.when(F.col("time_grain") == g, seq)
    grid = span.select("model_name", "series", F.explode(expected).alias("period"),
                       "first", "last")
    grid = grid.where((F.col("period") > F.col("first")) & (F.col("period") < F.col("last")))
    return grid.join(present, ["model_name", "series", "period"], "left_anti").select(
        "model_name", "series", F.col("period").alias("missing_period"))


def label_collisions(labels: DataFrame) -> DataFrame:
    """(model_name, series) labels -> groups of labels equal ignoring case."""
    d = labels.where(F.col("series").isNotNull()).select("model_name", "series").distinct()
    return (d.groupBy("model_name", F.lower("series").alias("series_lower"))
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sort_array(F.collect_list("series")).alias("labels"))
            .where(F.col("variants") > 1))


# ---- run history ------------------------------------------------------

def failed_runs(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by model and first error line."""
    return (runs.where(F.lower("status") == "failed")
            .groupBy("model_name", first_line("error_message").alias("error_head"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("run_timestamp").alias("first_at"),
                 F.max("run_timestamp").alias("last_at")))


def orphan_batches(output: DataFrame, runs: DataFrame) -> DataFrame:
    """Output batches whose run id has no run row at all."""
    logged = runs.select("forecast_run_id").distinct()
    return (output.join(logged, "forecast_run_id", "left_anti")
            .groupBy("forecast_run_id", "model_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("series").alias("series"),
                 F.min("forecast_date").alias("first_date"),
                 F.max("forecast_date").alias("last_date"),
                 F.max("horizon_periods").alias("max_horizon")))


def output_coverage(runs: DataFrame, output: DataFrame) -> DataFrame:
    """Logged row count of each completed run against the rows stored for it."""
    done = (runs.where(F.lower("status") == "completed").groupBy("forecast_run_id")
            .agg(F.max("rows_inserted").alias("rows_inserted")))
    stored = output.groupBy("forecast_run_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("forecast_id").alias("distinct_rows"))
    j = done.join(stored, "forecast_run_id", "left")
    return j.select(
        "forecast_run_id", "rows_inserted",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        F.when(F.col("rows_inserted").isNotNull(),
               F.col("rows_inserted") == F.coalesce("distinct_rows", F.lit(0))).alias("consistent"))


def run_times(runs: DataFrame) -> DataFrame:
    """One time per run id: its greatest run_timestamp."""
    return runs.groupBy("forecast_run_id").agg(F.max("run_timestamp").alias("run_time"))


def series_churn(output: DataFrame, runs: DataFrame) -> DataFrame:
    """Series added or dropped between consecutive completed runs of a model."""
    completed = runs.where(F.lower("status") == "completed")
    times = run_times(completed)
    series = output.select("model_name", "forecast_run_id", "series").distinct()
    model_runs = series.select("model_name", "forecast_run_id").distinct().join(times, "forecast_run_id")
    w = Window.partitionBy("model_name").orderBy("run_time", "forecast_run_id")
    chain = model_runs.withColumn("previous_run_id", F.lag("forecast_run_id").over(w)) \
        .where(F.col("previous_run_id").isNotNull()).select("model_name", "forecast_run_id",
                                                            "previous_run_id")
    cur = chain.join(series, ["model_name", "forecast_run_id"])
    prev = chain.join(series.withColumnRenamed("forecast_run_id", "previous_run_id"),
                      ["model_name", "previous_run_id"])
    keys = ["model_name", "forecast_run_id", "previous_run_id", "series"]
    added = cur.select(*keys).join(prev.select(*keys), keys, "left_anti") \
        .withColumn("change", F.lit("added"))
    dropped = prev.select(*keys).join(cur.select(*keys), keys, "left_anti") \
        .withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped).select("model_name", "forecast_run_id", "previous_run_id",
                                             "series", "change")


def forecast_revisions(output: DataFrame, runs: DataFrame) -> DataFrame:
    """Change of each forecast from one run to the next, per model, series, date."""
    times = run_times(runs)
    per_run = (output.distinct().groupBy("model_name", "series", "forecast_date", "forecast_run_id")
               .agg(F.avg("yhat").alias("yhat")).join(times, "forecast_run_id"))
    w = Window.partitionBy("model_name", "series", "forecast_date").orderBy("run_time",
                                                                           "forecast_run_id")
    x = per_run.select("*", F.lag("forecast_run_id").over(w).alias("previous_run_id"),
                       F.lag("yhat").over(w).alias("previous_yhat"))
    return x.where(F.col("previous_run_id").isNotNull()).select(
        "model_name", "series", "forecast_date", "forecast_run_id", "previous_run_id", "yhat",
        "previous_yhat", (F.col("yhat") - F.col("previous_yhat")).alias("revision"))


def stalled_models(registry: DataFrame, runs: DataFrame, as_of: dt.datetime,
                   max_age_days: int = 35) -> DataFrame:
    """Enabled models whose last completed run is older than ``max_age_days``."""
    done = (runs.where(F.lower(F.trim("status")) == "completed")
            .groupBy(F.lower("model_name").alias("_k"))
            .agg(F.max("run_timestamp").alias("last_completed_at")))
    models = registry.where(F.col("enabled")).select("model_name",
                                                     F.lower("model_name").alias("_k"))
    j = models.join(done, "_k", "left")
    as_of_c = ntz_literal(as_of)
    limit = as_of_c - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(max_age_days))
    secs = F.timestamp_diff("SECOND", F.col("last_completed_at"), as_of_c)
    days = F.floor(secs / F.lit(86_400)).cast("long")
    return j.where(F.col("last_completed_at").isNull() | (F.col("last_completed_at") < limit)) \
        .select("model_name", "last_completed_at", days.alias("days_since"))


def changed_horizons(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct runs whose logged horizon is not the registry's, whatever their status."""
    models = sized_broadcast(registry.select(F.col("model_name").alias("_reg"), F.lower("model_name").alias("_k"),
                                             F.col("forecast_periods").alias("registry_periods")))
    return runs.join(models, F.lower("model_name") == F.col("_k")).where(F.col("forecasting_periods") != F.col("registry_periods")).select(
        "forecast_run_id", F.col("_reg").alias("model_name"), "run_timestamp", "status", "executed_by", "forecasting_periods",
        "registry_periods").distinct()


def training_size_drift(training: DataFrame) -> DataFrame:
    w = Window.partitionBy("model_name").orderBy("training_timestamp", "forecast_model_fqn")
    prev = F.lag("training_rows").over(w)
    x = training.select("model_name", "training_timestamp", "training_rows",
                        prev.alias("previous_training_rows"))
    ratio = F.when(F.col("previous_training_rows").isNotNull() & (F.col("previous_training_rows") != 0),
                   F.col("training_rows") / F.col("previous_training_rows") - 1)
    return x.select("*", ratio.cast("double").alias("change_ratio"))


def current_versions(training: DataFrame) -> DataFrame:
    """Newest training-log row per model (ties: greatest fqn), with the count."""
    best = training.groupBy("model_name").agg(
        F.max(F.struct("training_timestamp", "forecast_model_fqn", "model_status", "training_rows",
                       "training_start_date", "training_end_date")).alias("v"),
        F.count(F.lit(1)).alias("trainings"))
    return best.select("model_name", "v.forecast_model_fqn", "v.training_timestamp",
                       "v.model_status", "v.training_rows", "v.training_start_date",
                       "v.training_end_date", "trainings")


def model_inventory(raw_registry: DataFrame, training: DataFrame, runs: DataFrame) -> DataFrame:
    """One status line per registry row."""
    reg = raw_registry.select("model_name", enabled_flag("enabled").alias("enabled"),
                              F.lower("model_name").alias("_k"))
    tr = training.groupBy(F.lower("model_name").alias("_k")).agg(
        F.count(F.lit(1)).alias("trainings"), F.max("training_timestamp").alias("last_trained_at"))
    ru = runs.groupBy(F.lower("model_name").alias("_k")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.struct("run_timestamp", "forecast_run_id", "status")).alias("_last"),
        F.count_if(F.lower("status") == "completed").alias("completed_runs"))
    j = reg.join(tr, "_k", "left").join(ru, "_k", "left")
    return j.select("model_name", "enabled", F.coalesce("trainings", F.lit(0)).alias("trainings"),
                    "last_trained_at", F.coalesce("runs", F.lit(0)).alias("runs"),
                    F.col("_last.run_timestamp").alias("last_run_at"),
                    F.col("_last.status").alias("last_run_status"),
                    F.coalesce("completed_runs", F.lit(0)).alias("completed_runs"))


# ---- facts ------------------------------------------------------------

def unknown_centres(facts: DataFrame, dim: DataFrame, key: str, date_col: str,
                    source: str) -> DataFrame:
    known = sized_broadcast(dim.select(F.col("dim_fqhc_key").alias(key)).distinct())
    x = facts.join(known, key, "left_anti")
    return x.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("first_date"),
                              F.max(date_col).alias("last_date")).select(
        F.lit(source).alias("source"), F.col(key).alias("centre_key"), "rows", "first_date",
        "last_date")


def late_arrivals(facts: DataFrame, grace_days: int = 30) -> DataFrame:
    """Per centre and month: rows loaded after the month closed plus grace days."""
    x = facts.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    # The deadline is the end of the day that is grace_days after the month's last day.
    deadline = F.date_add(F.last_day("month"), grace_days + 1)
    late = F.col("loaded_at") >= F.to_timestamp_ntz(deadline.cast("string"))
    return x.groupBy("dim_accountable_fqhc_key", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("total_open_care_gaps"))), F.lit(0)).cast("long")
        .alias("late_open_gaps"),
        F.max("loaded_at").alias("last_loaded_at"))


def retrain_candidates(specs, training: DataFrame, gaps_rows: DataFrame,
                       util_rows: DataFrame) -> DataFrame:
    """Models whose input got facts loaded after their last training.

    ``gaps_rows``/``util_rows`` are the qualifying fact rows (with loaded_at)
    of the two inputs.  Each is read once, counting for all of its models.
    """
    spark = training.sparkSession
    last = {r.k: r.t for r in training.groupBy(F.lower("model_name").alias("k")).agg(
        F.max("training_timestamp").alias("t")).toLocalIterator()}
    out = []
    for ref, rows in (("gaps_by_centre", gaps_rows), ("utilization_by_centre", util_rows)):
        models = [(s.model_name, last.get(s.model_name.lower())) for s in specs if s.input_ref == ref]
        if models:
            counts = rows.agg(*[F.count(F.lit(1)) if at is None else F.count_if(F.col("loaded_at") > ntz_literal(at))
                                for _, at in models]).first()
            out += [(name, at, n) for (name, at), n in zip(models, counts, strict=True) if n > 0 or at is None]
    return spark.createDataFrame(out, "model_name string, last_trained_at timestamp_ntz, new_rows bigint")


def top_centres(rollup: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` centres by open gaps in every month (ties by name)."""
    x = rollup.where(F.col("fqhc").isNotNull() & F.col("total_open_care_gaps").isNotNull())
    w = Window.partitionBy("gap_month").orderBy(F.col("total_open_care_gaps").desc(),
                                                F.col("fqhc").asc())
    return x.select("gap_month", F.row_number().over(w).alias("rank"), "fqhc",
                    "total_open_care_gaps").where(F.col("rank") <= k)


def expected_rows(scoped: DataFrame, specs) -> DataFrame:
    spark = scoped.sparkSession
    trained = (scoped.where(F.col("value").isNotNull()).groupBy("model_name")
               .agg(F.count_distinct("series").alias("trained_series")))
    models = spark.createDataFrame([(s.model_name, s.forecast_periods) for s in specs],
                                   "model_name string, forecast_periods int")
    j = models.join(trained, "model_name", "left")
    n = F.coalesce("trained_series", F.lit(0)).cast("long")
    return j.select("model_name", n.alias("trained_series"), "forecast_periods",
                    (n * F.col("forecast_periods")).alias("expected_rows"))
