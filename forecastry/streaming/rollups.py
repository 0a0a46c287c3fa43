"""Streaming rollups: care gaps by centre, run health, latest forecast.

Each job reads a folder of Parquet files as a stream (files are taken in
arrival order, ``max_files`` per micro-batch), keeps exact state in Spark's
checkpoint under ``state_dir`` and upserts changed keys into snapshot tables
(see ``sinks``).  ``trigger(availableNow=True)`` consumes everything present
and stops; run the same call again later, with the same ``state_dir``, to
pick up new files from the last checkpoint.  No row is dropped for being
late: there is no watermark, because a late care-gap row must still update
its own month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.sizing import sized_broadcast
from ..operators import inputs
from ..operators.reports import LATEST_COLUMNS, OUTPUT_COLUMNS
from .sinks import SnapshotTable, null_safe_on

GAP_KEYS = ["fqhc", "gap_month"]
HEALTH_KEYS = ["run_date", "model_name"]


def _stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true").parquet(source))


def _run(df: DataFrame, table: SnapshotTable, checkpoint: str):
    return (df.writeStream.outputMode("update").foreachBatch(table.sink())
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _table(spark, state_dir, name, schema, keys):
    return SnapshotTable(spark, os.path.join(state_dir, name), schema, keys)


GAP_SUM_SCHEMA = T.StructType([T.StructField("fqhc", T.StringType()),
                               T.StructField("gap_month", T.DateType())]
                              + [T.StructField(c, T.LongType()) for c in inputs.GAP_SUMS])
GAP_MEMBER_SCHEMA = T.StructType([T.StructField("fqhc", T.StringType()),
                                  T.StructField("gap_month", T.DateType()),
                                  T.StructField("member_count", T.LongType())])


def stream_gaps_by_centre(spark: SparkSession, source: str, dim: DataFrame, state_dir: str,
                          cutoff=inputs.GAPS_CUTOFF, max_files: int = 1) -> DataFrame:
    """Monthly care-gap rollup per centre, kept current from a stream of facts.

    Two stateful queries share the source: one sums the gap totals per
    (centre, month); the other drops repeated (centre, month, member) keys
    and counts what is left, which gives exact distinct members.  Returns
    the rollup as of the last processed micro-batch.
    """
    names = sized_broadcast(dim.select(F.col("dim_fqhc_key").alias("_k"), "fqhc"))

    def kept():
        s = inputs.gaps_facts(_stream(spark, source, schemas.FACT_CARE_GAPS, max_files), cutoff)
        s = s.join(names, s["dim_accountable_fqhc_key"] == names["_k"], "left")
        return s.withColumn("gap_month", F.trunc("date", "month"))

    sums = kept().groupBy(*GAP_KEYS).agg(*[F.sum(c).alias(c) for c in inputs.GAP_SUMS])
    members = (kept().dropDuplicates(GAP_KEYS + ["dim_member_key"])
               .groupBy(*GAP_KEYS).agg(F.count(F.lit(1)).alias("member_count")))
    t_sum = _table(spark, state_dir, "gap_sums", GAP_SUM_SCHEMA, GAP_KEYS)
    t_mem = _table(spark, state_dir, "gap_members", GAP_MEMBER_SCHEMA, GAP_KEYS)
    q1 = _run(sums, t_sum, os.path.join(state_dir, "checkpoints", "gap_sums"))
    q2 = _run(members, t_mem, os.path.join(state_dir, "checkpoints", "gap_members"))
    q1.awaitTermination()
    q2.awaitTermination()
    return read_gaps_by_centre(spark, state_dir)


def read_gaps_by_centre(spark: SparkSession, state_dir: str) -> DataFrame:
    s = _table(spark, state_dir, "gap_sums", GAP_SUM_SCHEMA, GAP_KEYS).read()
    m = _table(spark, state_dir, "gap_members", GAP_MEMBER_SCHEMA, GAP_KEYS).read()
    j = s.join(m, null_safe_on(s, m, GAP_KEYS), "inner")
    return j.select(s["fqhc"], s["gap_month"], "member_count", *inputs.GAP_SUMS)


HEALTH_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("model_name", T.StringType()),
    T.StructField("total_runs", T.LongType()), T.StructField("successful_runs", T.LongType()),
    T.StructField("failed_runs", T.LongType()), T.StructField("avg_rows_per_run", T.DoubleType()),
    T.StructField("max_rows", T.LongType()), T.StructField("min_rows", T.LongType())])


def stream_run_health(spark: SparkSession, source: str, state_dir: str,
                      max_files: int = 1) -> DataFrame:
    """Daily run-health figures per model, kept current from a stream of run rows."""
    runs = _stream(spark, source, schemas.FORECAST_RUN, max_files)
    agg = runs.groupBy(F.to_date("run_timestamp").alias("run_date"), "model_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum((F.col("status") == "completed").cast("long")).alias("successful_runs"),
        F.sum((F.col("status") == "failed").cast("long")).alias("failed_runs"),
        F.avg("rows_inserted").alias("avg_rows_per_run"), F.max("rows_inserted").alias("max_rows"),
        F.min("rows_inserted").alias("min_rows"))
    t = _table(spark, state_dir, "run_health", HEALTH_SCHEMA, HEALTH_KEYS)
    _run(agg, t, os.path.join(state_dir, "checkpoints", "run_health")).awaitTermination()
    return t.read().orderBy(F.col("run_date").desc_nulls_first(), F.col("model_name").asc_nulls_last())


BATCH_SCHEMA = T.StructType([T.StructField("forecast_run_id", T.StringType()),
                             T.StructField("model_name", T.StringType()),
                             T.StructField("rows", T.LongType())])
BEST_RUN_SCHEMA = T.StructType([
    T.StructField("forecast_run_id", T.StringType()),
    T.StructField("best", T.StructType([
        T.StructField("data_as_of_month", T.DateType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("forecasting_periods", T.IntegerType()),
        T.StructField("time_grain", T.StringType())]))])


def stream_latest_forecast(spark: SparkSession, output_source: str, run_source: str,
                           state_dir: str, max_files: int = 1) -> DataFrame:
    """Each model's latest forecast, kept current from streams of batches and run rows.

    State kept by Spark: the set of (run, model) batches seen with their row
    counts, and per run id the best qualifying run row.  Output rows land in
    a table partitioned by model through Spark's exactly-once file sink.  A
    batch becomes visible only once a qualifying run row for it has arrived.
    """
    out = _stream(spark, output_source, schemas.FORECAST_OUTPUT, max_files)
    runs = _stream(spark, run_source, schemas.FORECAST_RUN, max_files)
    batches = out.groupBy("forecast_run_id", "model_name").agg(F.count(F.lit(1)).alias("rows"))
    ok = runs.where(F.col("data_as_of_month").isNotNull() & (F.lower("status") != "failed"))
    best = ok.groupBy("forecast_run_id").agg(F.max(F.struct(
        "data_as_of_month", "run_timestamp", "forecasting_periods", "time_grain")).alias("best"))
    t_b = _table(spark, state_dir, "batches", BATCH_SCHEMA, ["forecast_run_id", "model_name"])
    t_r = _table(spark, state_dir, "runs", BEST_RUN_SCHEMA, ["forecast_run_id"])
    landed = os.path.join(state_dir, "landed_output")
    q_land = (out.writeStream.format("parquet").partitionBy("model_name")
              .option("checkpointLocation", os.path.join(state_dir, "checkpoints", "landed"))
              .trigger(availableNow=True).start(landed))
    q_b = _run(batches, t_b, os.path.join(state_dir, "checkpoints", "batches"))
    q_r = _run(best, t_r, os.path.join(state_dir, "checkpoints", "runs"))
    for q in (q_land, q_b, q_r):
        q.awaitTermination()
    return read_latest_forecast(spark, state_dir)


def read_latest_forecast(spark: SparkSession, state_dir: str) -> DataFrame:
    b = _table(spark, state_dir, "batches", BATCH_SCHEMA, ["forecast_run_id", "model_name"]).read()
    r = _table(spark, state_dir, "runs", BEST_RUN_SCHEMA, ["forecast_run_id"]).read()
    cand = b.join(r, "forecast_run_id").select(
        "model_name", "best.data_as_of_month", "best.run_timestamp", "forecast_run_id",
        "best.forecasting_periods", "best.time_grain")
    win = cand.groupBy("model_name").agg(F.max(F.struct(
        "data_as_of_month", "run_timestamp", "forecast_run_id", "forecasting_periods",
        "time_grain")).alias("w")).select("model_name", "w.*")
    landed = spark.read.schema(schemas.FORECAST_OUTPUT).parquet(os.path.join(state_dir, "landed_output"))
    rows = landed.select(*OUTPUT_COLUMNS)
    return rows.join(sized_broadcast(win), ["model_name", "forecast_run_id"]).select(*LATEST_COLUMNS)
