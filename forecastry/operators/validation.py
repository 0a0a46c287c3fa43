"""Split fact rows into clean rows and quarantined rows with a reason.

Each row gets the first failing reason of an ordered list of checks, as one
CASE expression, so splitting is a single map-side pass (plus a broadcast
key lookup for unknown centres).  Clean plus quarantined rows always equal
the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import unquote
from ..functions.sizing import sized_broadcast
from ..session import reuse


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, bad in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def with_known_centre(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    keys = sized_broadcast(dim.select(F.col("dim_fqhc_key").alias("_known")).distinct())
    return facts.join(keys, facts[key] == keys["_known"], "left")


def care_gap_reasons(facts: DataFrame, dim: DataFrame) -> DataFrame:
    x = with_known_centre(facts, dim, "dim_accountable_fqhc_key")
    counts = ["total_open_care_gaps", "total_closed_care_gaps", "open_care_gaps_count",
              "closed_care_gaps_count"]
    reason = first_reason([
        ("null_member", F.col("dim_member_key").isNull()),
        ("unknown_member", F.col("dim_member_key") == -1),
        ("null_date", F.col("date").isNull()),
        ("null_centre", F.col("dim_accountable_fqhc_key").isNull()),
        ("unknown_centre", F.col("_known").isNull()),
        ("null_total", F.col("total_open_care_gaps").isNull()
         | F.col("total_closed_care_gaps").isNull()),
        ("negative_count", F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts])),
    ])
    return x.withColumn("reason", reason).drop("_known")


def utilization_reasons(facts: DataFrame, dim: DataFrame) -> DataFrame:
    x = with_known_centre(facts, dim, "dim_fqhc_key")
    counts = ["total_ed_visits", "total_avoidable_ed_visits", "total_ip_stays", "total_readmissions"]
    reason = first_reason([
        ("null_date", F.col("visit_date").isNull()),
        ("null_centre", F.col("dim_fqhc_key").isNull()),
        ("unknown_centre", F.col("_known").isNull()),
        ("null_count", F.greatest(*[F.col(c).isNull() for c in counts])),
        ("negative_count", F.greatest(*[F.col(c) < 0 for c in counts])),
        ("inconsistent_count", (F.col("total_avoidable_ed_visits") > F.col("total_ed_visits"))
         | (F.col("total_readmissions") > F.col("total_ip_stays"))),
    ])
    return x.withColumn("reason", reason).drop("_known")


def first_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Flag ``_first`` on exactly one row of every group of identical keys.

    The smallest row id per group is found with a grouped ``min`` (partially
    aggregated, so a group holding a large share of the rows does not land in
    one task) and joined back on the unique row id, which cannot skew.  There
    are about as many groups as rows, but well compressed files look small
    enough to broadcast them, so the join is told to shuffle.
    """
    x = df.withColumn("_id", F.monotonically_increasing_id())
    firsts = x.groupBy(*keys).agg(F.min("_id").alias("_id")).select("_id", F.lit(True).alias("_first"))
    return x.join(firsts.hint("merge"), "_id", "left").drop("_id")


def enrollment_reasons(ff: DataFrame) -> DataFrame:
    """Enrollment rows that would distort member counts per plan.

    Repeats: the first copy of an identical row passes, later copies fail.
    Plan variants: among spellings equal after trimming and lower-casing,
    every spelling but the most frequent (ties: smallest) fails.
    """
    x = first_copies(ff, ["vb_report_month", "health_plan", "dim_member_key"])
    spellings = (ff.where(F.col("health_plan").isNotNull())
                 .groupBy("health_plan").agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_norm", F.lower(F.trim("health_plan"))))
    best = spellings.groupBy("_norm").agg(
        F.min_by("health_plan", F.struct(F.negative("_n"), "health_plan")).alias("_preferred"))
    # One row per plan spelling; cached so the size probe does not rescan the facts.
    x = x.withColumn("_norm", F.lower(F.trim("health_plan"))).join(
        sized_broadcast(reuse(best)), "_norm", "left")
    reason = first_reason([
        ("null_month", F.col("vb_report_month").isNull()),
        ("not_month_start", F.dayofmonth("vb_report_month") != 1),
        ("null_plan", F.col("health_plan").isNull() | (F.trim("health_plan") == "")),
        ("null_member", F.col("dim_member_key").isNull()),
        ("repeated_row", F.col("_first").isNull()),
        ("plan_variant", F.col("health_plan") != F.col("_preferred")),
    ])
    return x.withColumn("reason", reason).drop("_first", "_norm", "_preferred")


def raw_forecast_reasons(raw: DataFrame) -> DataFrame:
    """Raw service rows that cannot be stored, with the first failing reason."""
    keys = ["request_id", "model_name", "_label", "ts"]
    x = raw.withColumn("_label", unquote("series"))
    dups = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("_dups")).where(F.col("_dups") > 1)
    x = x.join(dups, keys, "left")
    lo, hi, fc = F.col("lower_bound"), F.col("upper_bound"), F.col("forecast")
    bare = F.regexp_replace(F.col("series"), r'^[\s"]+|[\s"]+$', "")
    reason = first_reason([
        ("null_series", F.col("series").isNull() | (bare == "")),
        ("nan_forecast", fc.isNull() | F.isnan(fc)),
        ("bound_half_null", lo.isNull() != hi.isNull()),
        ("inverted_bounds", lo.isNotNull() & hi.isNotNull() & ((lo > fc) | (fc > hi))),
        ("duplicate_period", F.col("_dups").isNotNull()),
    ])
    return x.withColumn("reason", reason).drop("_label", "_dups")


def written_apart(df_with_reason: DataFrame, target: str) -> DataFrame:
    """Write the rows under ``clean=true`` and ``clean=false`` in ``target`` and read them back."""
    spark, rows = df_with_reason.sparkSession, df_with_reason.withColumn("clean", F.col("reason").isNull())
    rows.write.mode("errorifexists").partitionBy("clean").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)
