"""Append-only forecast store on Parquet.

Layout under one root folder::

    forecast_output/, forecast_run/, forecast_training/   rows as runs and trainings append them
    forecast_registry/                                    models added to the registry
    compacted/<table>/<time>/                             one file set per compaction
    compactions/                                          one row per compaction: its folder, and until when it holds all rows
    models/version=<v>/                                   fitted coefficients per training batch

A store may sit on top of a read-only ``base`` folder holding earlier
history: reads return the base rows plus this store's own appends, so the
history is never copied.  A run writes its data first and its log row last:
reports join output to run rows, which hides a batch until its run row exists.
Every training writes a new model version and the newest training-log row names
the current one.  Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.sizing import bounded_collect
from .tables import read_table

MODEL_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("time_grain", T.StringType()),
    T.StructField("m", T.IntegerType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("first_period", T.DateType()),
    T.StructField("last_period", T.DateType()),
    T.StructField("last_t", T.LongType()),
    T.StructField("input_end", T.DateType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("seasons", T.ArrayType(T.StructType([
        T.StructField("s", T.LongType()),
        T.StructField("n_s", T.LongType()),
        T.StructField("mean_t", T.DoubleType()),
        T.StructField("mean_y", T.DoubleType()),
    ]))),
])
COMPACTIONS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("before", T.DateType()),
])
TABLE_SCHEMAS = {
    "forecast_output": schemas.FORECAST_OUTPUT,
    "forecast_run": schemas.FORECAST_RUN,
    "forecast_training": schemas.FORECAST_TRAINING,
    "forecast_registry": schemas.REGISTRY_RAW,
}
#: Day on which a row was appended, kept in the store's own files only.
APPENDED_ON = T.StructField("appended_on", T.DateType())


def missing_path(e: AnalysisException) -> bool:
    msg = str(e)
    return any(k in msg for k in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA"))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet folder with an explicit schema; an absent folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as e:
        if not missing_path(e):
            raise
        return spark.createDataFrame([], schema)


def _stamp() -> str:
    """Name that sorts by the time it was made, whatever clock a run logs."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


class ForecastStore:
    """History tables and model versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 database: str | None = None, namespace: str = "forecasting"):
        self.spark = spark
        self.root = root
        self.base = base
        self.database = database or root  # logged as model_database
        self.namespace = namespace

    # ---- tables -------------------------------------------------------
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def own(self, name: str) -> DataFrame:
        """Rows appended to this store, with the day of each."""
        return read_or_empty(self.spark, self.path(name), T.StructType([*TABLE_SCHEMAS[name].fields, APPENDED_ON]))

    def latest_compaction(self, name: str):
        """``(folder, before)`` of the table's newest compaction, or None."""
        log = read_or_empty(self.spark, os.path.join(self.root, "compactions"), COMPACTIONS)
        return log.where(F.col("table_name") == name).agg(F.max(F.struct("folder", "before")).alias("c")).first()["c"]

    def read(self, name: str, until: dt.date | None = None) -> DataFrame:
        """The whole table, or what was appended before the day ``until``.

        These are the rows of the newest compaction, else of the base, and all appended since.
        """
        done, own = self.latest_compaction(name), self.own(name)
        if until is not None:
            own = own.where(F.col("appended_on") < F.lit(until))
        if done is not None:
            own = own.where(F.col("appended_on") >= F.lit(done.before))
            old = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                os.path.join(self.root, "compacted", name, done.folder))
        elif self.base is None:
            return own.drop("appended_on")
        else:
            try:
                old = read_table(self.spark, self.base, name)
            except AnalysisException as e:
                if not missing_path(e):
                    raise
                return own.drop("appended_on")
        return old.unionByName(own.drop("appended_on"))

    def append(self, name: str, df: DataFrame) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields],
                   F.lit(today()).alias("appended_on"))
         .write.mode("append").parquet(self.path(name)))

    def compact(self, name: str, before: dt.date | None = None) -> None:
        """Replace all rows appended ``before`` a day, and those of the base, by the distinct ones among them.

        Readers switch to the new files with one appended row.  Newer appends are left alone, so runs may go on
        meanwhile; the default leaves out today and yesterday, as a run may have begun before midnight.
        """
        done = self.latest_compaction(name)
        before = max(filter(None, [before or today() - dt.timedelta(days=1), done and done.before]))
        folder = _stamp()
        self.read(name, before).distinct().write.parquet(os.path.join(self.root, "compacted", name, folder))
        self.spark.createDataFrame([(name, folder, before)], COMPACTIONS).coalesce(1).write.mode("append").parquet(
            os.path.join(self.root, "compactions"))

    # ---- model versions ----------------------------------------------
    def new_version(self) -> str:
        return "v" + _stamp()

    def fqn(self, model_name: str, version: str) -> str:
        return f"{self.database}.{self.namespace}.{model_name}@{version}"

    def write_models(self, coefficients: DataFrame) -> None:
        """Coefficients of one or more new versions, named in the column ``version``."""
        (coefficients.select("version", *[F.col(f.name).cast(f.dataType) for f in MODEL_SCHEMA.fields])
         .write.mode("append").partitionBy("version").parquet(self.path("models")))

    def read_version(self, version: str) -> DataFrame:
        """Coefficients of all models of a version."""
        return read_or_empty(self.spark, os.path.join(self.path("models"), f"version={version}"), MODEL_SCHEMA)

    def read_model(self, fqn: str) -> DataFrame:
        version = fqn.rsplit("@", 1)[1]
        df = self.read_version(version)
        # Names may hold dots, so the whole qualified name is compared, not taken apart.
        whole = F.concat(F.lit(f"{self.database}.{self.namespace}."), "model_name", F.lit(f"@{version}"))
        return df.where(whole == fqn)

    def current_fqn(self, model_name: str) -> str | None:
        """Newest logged version of a model in this store (name ignoring case)."""
        t = self.own("forecast_training")
        rows = bounded_collect(
            t.where(F.lower("model_name") == model_name.lower())
             .agg(F.max(F.struct("training_timestamp", "forecast_model_fqn")).alias("v")), 1)
        v = rows[0].v if rows else None
        return None if v is None else v.forecast_model_fqn

    def current_models(self) -> DataFrame:
        """Coefficients of the newest logged version of every model in this store."""
        newest = self.own("forecast_training").groupBy(F.lower("model_name").alias("_key")).agg(
            F.max(F.struct("training_timestamp", "forecast_model_fqn")).alias("v")).select(
            "_key", F.substring_index("v.forecast_model_fqn", "@", -1).alias("version"))
        every = read_or_empty(self.spark, self.path("models"), T.StructType([*MODEL_SCHEMA, T.StructField("version", T.StringType())]))
        return every.withColumn("_key", F.lower("model_name")).join(newest, ["version", "_key"]).drop("version", "_key")
