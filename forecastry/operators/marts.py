"""Upstream marts rebuilt from raw facts: the care-gap mart by centre short
code and forward-filled monthly enrollment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import sized_broadcast
from .inputs import gaps_facts

MART_COLUMNS = ["fqhc_short", "report_month", "backlog_open_care_gaps", "eligible_open_care_gaps",
                "eligible_closed_care_gaps", "er_visit_count", "closure_rate"]


def care_gap_mart(gaps: DataFrame, utilization: DataFrame, dim: DataFrame,
                  cutoff=None) -> DataFrame:
    """Monthly mart per centre short code.

    backlog = open gap totals; eligible open and closed = gap row counts;
    emergency visits from utilization; closure rate = closed / (open + closed),
    NULL when there were no eligible gaps.  Facts whose centre has no short
    code form the NULL site.
    """
    codes = sized_broadcast(dim.select(F.col("dim_fqhc_key").alias("_k"), "fqhc_short"))
    g = gaps_facts(gaps, cutoff) if cutoff else gaps.where(
        F.col("dim_member_key").isNotNull() & (F.col("dim_member_key") != -1)
        & F.col("date").isNotNull())
    g = g.join(codes, g["dim_accountable_fqhc_key"] == codes["_k"], "left")
    gm = g.groupBy("fqhc_short", F.trunc("date", "month").alias("report_month")).agg(
        F.sum("total_open_care_gaps").alias("backlog_open_care_gaps"),
        F.sum("open_care_gaps_count").alias("eligible_open_care_gaps"),
        F.sum("closed_care_gaps_count").alias("eligible_closed_care_gaps"))
    u = utilization.where(F.col("visit_date").isNotNull())
    u = u.join(codes, u["dim_fqhc_key"] == codes["_k"], "left")
    um = u.groupBy("fqhc_short", F.trunc("visit_date", "month").alias("report_month")).agg(
        F.sum("total_ed_visits").alias("er_visit_count"))
    # Both monthly rollups are stacked and summed, so that sites without a code meet too.
    j = (gm.unionByName(um, allowMissingColumns=True).groupBy("fqhc_short", "report_month")
         .agg(*[F.sum(c).alias(c) for c in MART_COLUMNS[2:-1]]))
    total = F.col("eligible_open_care_gaps") + F.col("eligible_closed_care_gaps")
    rate = F.when(total > 0, F.col("eligible_closed_care_gaps") / total)
    return j.select(*MART_COLUMNS[:-1], rate.cast("double").alias("closure_rate"))


def forward_fill_enrollment(records: DataFrame) -> DataFrame:
    """One row per member and month from the first to the last record month.

    A month without a fresh record carries the plan of the member's latest
    earlier record (``carried`` is true).  A month with several plans keeps
    the smallest spelling.  Rows without member, month or plan carry no
    evidence and are left out.
    """
    fresh = (records.where(F.col("dim_member_key").isNotNull()
                           & F.col("vb_report_month").isNotNull()
                           & F.col("health_plan").isNotNull())
             .groupBy("dim_member_key", F.trunc("vb_report_month", "month").alias("month"))
             .agg(F.min("health_plan").alias("health_plan")))
    w = Window.partitionBy("dim_member_key").orderBy("month")
    nxt = F.lead("month").over(w)
    x = fresh.withColumn("_next", nxt)
    last = F.coalesce(F.add_months(F.col("_next"), -1), F.col("month"))
    months = F.sequence(F.col("month"), last, F.make_interval(F.lit(0), F.lit(1)))
    out = x.select("dim_member_key", "health_plan", "month",
                   F.explode(months).alias("vb_report_month"))
    return out.select("vb_report_month", "health_plan", "dim_member_key",
                      (F.col("vb_report_month") != F.col("month")).alias("carried"))
