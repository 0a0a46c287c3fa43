"""Helpers the corpus operators share: staging and connected components."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then depend on files that every executor can reach, so losing
    an executor costs no recomputation of what came before.
    """
    path = os.path.join(fresh_work_dir(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Pass at most ``rows`` rows at a time between tasks and Python in jobs that run within.

    Each core holds several copies of its batch, so this bounds the memory that whole texts take.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def held_bytes(column: Column, kind: T.DataType) -> Column:
    """About as many bytes as a value takes in a broadcast table."""
    if isinstance(kind, T.ArrayType):
        fields = len(kind.elementType.fields) if isinstance(kind.elementType, T.StructType) else 1
        return 16 + 8 * fields * F.greatest(F.size(column), F.lit(0))
    if isinstance(kind, T.StructType):
        return F.lit(16 + 8 * len(kind.fields))
    return F.lit(8)


def small_or_not(df: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """``df`` (a staged table of numbers) marked for broadcast if it holds at most ``max_bytes``.

    It then joins without moving the other side.  A larger table stays as it is
    and is joined by a shuffle.
    """
    width = sum((held_bytes(F.col(f.name), f.dataType) for f in df.schema), F.lit(8))
    return F.broadcast(df) if (df.agg(F.sum(width)).first()[0] or 0) <= max_bytes else df


def stars_only(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
                                          )).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty()


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the long columns ``a`` and ``b``; the result has one row
    ``(node, component)`` per node that occurs in a link between two different
    nodes.  Every round points each node's larger neighbours, then its smaller
    ones, at the smallest node it knows (large-star and small-star steps).
    Only grouped minima and joins are used, so no neighbour list is gathered.
    Rounds are staged in the shared folder and stop when only stars are left.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    for _ in range(max_rounds):
        if stars_only(edges):
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        edges = staged(small, "components")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)
