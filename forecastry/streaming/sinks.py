"""Keyed snapshot table fed by a streaming query's ``foreachBatch``.

The streaming query keeps exact aggregate state in Spark's checkpoint and
emits, per micro-batch, the absolute values of the keys that changed
(update mode).  The sink stages those rows once (so the micro-batch is not
computed twice), writes a new snapshot = previous snapshot minus the changed
keys plus their new rows, then appends one pointer row.  Because the
emitted values are absolute, replaying a micro-batch after a failure writes
the same snapshot again: a restart never counts a row twice.  The table is
a rollup (keys x periods), so a snapshot stays small however much data has
streamed through.  Old snapshots are kept, never deleted.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sizing import bounded_collect
from ..sources.store import read_or_empty

POINTERS = T.StructType([T.StructField("batch_id", T.LongType()),
                         T.StructField("snapshot", T.StringType())])


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class SnapshotTable:
    """Upsert-by-key table under ``root`` with a pointer log of snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root, schema, keys

    def _pointers(self) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.root, "_pointers"), POINTERS)

    def _snapshot_before(self, batch_id: int | None) -> str | None:
        p = self._pointers()
        if batch_id is not None:
            p = p.where(F.col("batch_id") < batch_id)
        rows = bounded_collect(p.agg(F.max(F.struct("batch_id", "snapshot")).alias("s")), 1)
        s = rows[0].s if rows else None
        return None if s is None else s.snapshot

    def read(self) -> DataFrame:
        snap = self._snapshot_before(None)
        if snap is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.root, snap))

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        staged = os.path.join(self.root, f"changes-{tag}")
        changed.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(staged)
        changed = self.spark.read.schema(self.schema).parquet(staged)
        prev = self._snapshot_before(batch_id)
        if prev is None:
            merged = changed
        else:
            old = self.spark.read.schema(self.schema).parquet(os.path.join(self.root, prev))
            keys = changed.select(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).distinct()
            cond = reduce(lambda a, b: a & b,
                          [old[k].eqNullSafe(keys[f"_key_{k}"]) for k in self.keys])
            merged = old.join(keys, cond, "left_anti").unionByName(changed)
        name = f"snapshot-{tag}"
        merged.write.mode("errorifexists").parquet(os.path.join(self.root, name))
        self.spark.createDataFrame([(batch_id, name)], POINTERS).coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.root, "_pointers"))

    def sink(self):
        """``foreachBatch`` callback."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.upsert(batch, batch_id)
        return write
