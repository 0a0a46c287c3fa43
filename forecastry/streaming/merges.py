"""Merge daily loads of utilization facts into a stored monthly rollup.

Facts are split into load batches by the calendar date of ``loaded_at``.  The
rollup is stored per load date; the ledger says how many facts of each date it
covers and which merge wrote its part.  A merge rolls up the dates whose count
has changed, so a day that arrives in several pieces replaces its own part, and
a date already merged in full changes nothing.  Readers sum the newest parts.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import inputs
from ..sources.store import read_or_empty

KEYS = ["visit_month", "fqhc"]
PART_SCHEMA = T.StructType([T.StructField("load_date", T.DateType()),
                            T.StructField("visit_month", T.DateType()),
                            T.StructField("fqhc", T.StringType())]
                           + [T.StructField(c, T.LongType()) for c in inputs.UTILIZATION_SUMS]
                           + [T.StructField("merge", T.StringType())])
LEDGER = T.StructType([T.StructField("load_date", T.DateType()),
                       T.StructField("facts", T.LongType()),
                       T.StructField("merged_at", T.TimestampNTZType()),
                       T.StructField("merge", T.StringType())])


class UtilizationRollup:
    """Monthly utilization rollup by centre, maintained by merges."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def ledger(self) -> DataFrame:
        """The newest entry of each load date."""
        log = read_or_empty(self.spark, os.path.join(self.root, "_ledger"), LEDGER)
        return (log.groupBy("load_date").agg(F.max(F.struct("merged_at", "merge", "facts")).alias("e"))
                .select("load_date", "e.merge", "e.facts"))

    def read(self) -> DataFrame:
        parts = read_or_empty(self.spark, os.path.join(self.root, "parts"), PART_SCHEMA).alias("p")
        newest = self.ledger().alias("l")
        current = parts.join(newest, (F.col("p.merge") == F.col("l.merge"))
                             & F.col("p.load_date").eqNullSafe(F.col("l.load_date")), "left_semi")
        return current.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in inputs.UTILIZATION_SUMS])

    def merge(self, facts: DataFrame, dim: DataFrame, at: dt.datetime | None = None) -> DataFrame:
        """Bring every load date of ``facts`` up to date."""
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        dated = facts.withColumn("load_date", F.to_date("loaded_at"))
        counts, old = dated.groupBy("load_date").agg(F.count("*").alias("facts")).alias("n"), self.ledger().alias("l")
        changed = (counts.join(old, F.col("n.load_date").eqNullSafe(F.col("l.load_date"))
                               & (F.col("n.facts") == F.col("l.facts")), "left_anti")
                   .select("load_date", "facts", F.lit(at).cast("timestamp_ntz").alias("merged_at"),
                           F.lit(name).alias("merge")))
        pending = os.path.join(self.root, "pending", name)  # the ledger's entries, fixed before the rollup
        changed.write.parquet(pending)
        changed = self.spark.read.schema(LEDGER).parquet(pending)
        first, undated, n = changed.agg(F.min("load_date"), F.max(F.col("load_date").isNull()), F.count("*")).first()
        if not n:
            return self.read()
        if first is not None and not undated:  # reaches the scan, so settled days are not read again
            dated = dated.where(F.col("loaded_at") >= F.lit(first))
        rows, dates = dated.alias("f"), changed.select("load_date").alias("c")
        todo = rows.join(dates, F.col("f.load_date").eqNullSafe(F.col("c.load_date")), "left_semi")
        rolled = inputs.utilization_by_centre(todo, dim, "load_date").withColumn("merge", F.lit(name))
        rolled.select(*PART_SCHEMA.fieldNames()).write.mode("append").parquet(os.path.join(self.root, "parts"))
        changed.write.mode("append").parquet(os.path.join(self.root, "_ledger"))
        return self.read()
