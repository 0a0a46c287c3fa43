"""Load the results of a forecasting service into the forecast history.

Every request is one run.  Its usable rows are appended first and its run row
last, so reports show a request in full or not at all, and a load that stopped
half-way is finished by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..context import RunContext
from ..functions.grains import add_periods_by, period_start_by
from ..functions.keys import ntz_literal, unquote
from ..functions.sizing import sized_broadcast
from ..operators import validation
from ..operators.reports import OUTPUT_COLUMNS
from ..operators.shaping import history_row
from ..session import fresh_work_dir
from ..sources.store import ForecastStore
from ..sources.tables import Tables
from .common import registry


def numbered(raw: DataFrame) -> DataFrame:
    """Raw rows with their reason for quarantine, if any, and their horizon.

    The horizon is the position of a row's time among all times of its series in the request, unusable rows
    included, so quarantining one never shifts the others.
    """
    order = Window.partitionBy("request_id", "model_name", unquote("series")).orderBy("ts")
    return validation.raw_forecast_reasons(raw).withColumn("horizon_periods", F.dense_rank().over(order).cast("int"))


def load_results(store: ForecastStore, raw: DataFrame, models: DataFrame, ctx: RunContext, target: str) -> DataFrame:
    """Append the usable rows of all requests not yet logged; return what was appended.

    All rows of those requests are kept under ``target``, the unusable ones with their reason.  ``models`` gives
    each model's grain.
    """
    new = raw.join(store.read("forecast_run").select(F.col("forecast_run_id").alias("request_id")).distinct(), "request_id", "left_anti")
    rows = validation.written_apart(numbered(new), target)
    batch = rows.where("clean").select(F.col("request_id").alias("forecast_run_id"), "model_name", unquote("series").alias("series"),
                                       F.to_date("ts").alias("forecast_date"), "horizon_periods", "forecast", "lower_bound", "upper_bound")
    batch = history_row(batch, "forecast", "lower_bound", "upper_bound")
    done = store.read("forecast_output").select("forecast_run_id", "forecast_id", "horizon_periods")
    store.append("forecast_output", batch.join(done, done.columns, "left_anti"))

    grains = sized_broadcast(models.select(F.lower("model_name").alias("_key"), "time_grain"))
    now, grain = ctx.now(), F.coalesce(F.lower(F.trim("time_grain")), F.lit("monthly"))
    requests = rows.groupBy("request_id").agg(
        F.min("model_name").alias("model_name"), F.min("ts").alias("_first"), F.max("horizon_periods").alias("forecasting_periods"),
        F.count_if("clean").alias("rows_inserted"))
    store.append("forecast_run", requests.join(grains, F.lower("model_name") == F.col("_key"), "left").select(
        F.col("request_id").alias("forecast_run_id"), "model_name", ntz_literal(now).alias("run_timestamp"),
        add_periods_by(period_start_by("_first", grain), grain, F.lit(-1)).alias("data_as_of_month"), "forecasting_periods",
        F.coalesce("time_grain", F.lit("monthly")).alias("time_grain"), F.lit(schemas.OUTPUT_TABLE_NAME).alias("forecast_name"),
        F.lit("completed").alias("status"), "rows_inserted", ntz_literal(ctx.started_at).alias("start_timestamp"),
        ntz_literal(now).alias("end_timestamp"), F.lit(None).cast("string").alias("error_message"), F.lit(ctx.user).alias("executed_by")))
    return batch.select(*OUTPUT_COLUMNS)


def load_service_forecasts(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                           ctx: RunContext | None = None) -> DataFrame:
    """Load the table of raw results: quarantine unusable rows, append the others once, log each request as a run."""
    t, root = Tables(spark, tables_dir), store_root or fresh_work_dir(spark, "store")
    return load_results(ForecastStore(spark, root, base=tables_dir), t["raw_forecast"], registry(t), ctx or RunContext(),
                        os.path.join(fresh_work_dir(spark, "service_results"), "rows"))
