"""Roll fact tables up into the input series sets that models train on.

Each input set is one aggregation keyed by (series, period).  Partial
aggregation happens before the shuffle, and an exact distinct count is
planned as a first shuffle on (group, member) followed by a small one on the
group, so a hot centre or plan spreads over many tasks.  The centre
dimension is broadcast only after a bounded row count proves it small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import sized_broadcast

GAPS_CUTOFF = "2025-03-01"
GAP_SUMS = ["total_open_care_gaps", "total_closed_care_gaps", "open_care_gaps_count",
            "closed_care_gaps_count"]
UTILIZATION_SUMS = ["total_ed_visits", "total_avoidable_ed_visits", "total_ip_stays",
                    "total_readmissions"]


def _date_lit(d) -> F.Column:
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.isoformat()[:10]
    return F.lit(str(d)).cast("date")


def attach_centre(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join the centre name; unmatched or NULL keys give a NULL name."""
    names = sized_broadcast(dim.select(F.col("dim_fqhc_key").alias("_centre_key"), "fqhc"))
    return facts.join(names, facts[key] == names["_centre_key"], "left").drop("_centre_key")


def distinct_members(ff: DataFrame) -> DataFrame:
    """Exact distinct non-NULL members per (report month, plan); NULL groups kept."""
    return (ff.groupBy("vb_report_month", "health_plan")
            .agg(F.count_distinct("dim_member_key").alias("member_count")))


def gaps_facts(facts: DataFrame, cutoff=GAPS_CUTOFF) -> DataFrame:
    """Care-gap rows that count: known member, dated before the cutoff."""
    return facts.where(F.col("dim_member_key").isNotNull() & (F.col("dim_member_key") != -1)
                       & F.col("date").isNotNull() & (F.col("date") < _date_lit(cutoff)))


def gaps_by_centre(facts: DataFrame, dim: DataFrame, cutoff=GAPS_CUTOFF) -> DataFrame:
    """Monthly care-gap totals and distinct members per centre before ``cutoff``."""
    kept = attach_centre(gaps_facts(facts, cutoff), dim, "dim_accountable_fqhc_key")
    return (kept.groupBy("fqhc", F.trunc("date", "month").alias("gap_month"))
            .agg(F.count_distinct("dim_member_key").alias("member_count"),
                 *[F.sum(c).alias(c) for c in GAP_SUMS]))


def utilization_by_centre(facts: DataFrame, dim: DataFrame, *also_by: str) -> DataFrame:
    """Monthly utilization totals per centre; rows without a visit date dropped.

    ``also_by`` names further fact columns to group by.
    """
    kept = attach_centre(facts.where(F.col("visit_date").isNotNull()), dim, "dim_fqhc_key")
    return (kept.groupBy(F.trunc("visit_date", "month").alias("visit_month"), "fqhc", *also_by)
            .agg(*[F.sum(c).alias(c) for c in UTILIZATION_SUMS]))


def input_sets(tables, gaps_cutoff=GAPS_CUTOFF) -> dict:
    """Input set name -> zero-argument builder of its DataFrame."""
    return {
        "members_by_plan": lambda: distinct_members(tables["fact_care_gap_ff"]),
        "gaps_by_centre": lambda: gaps_by_centre(tables["fact_care_gaps"], tables["dim_fqhc"],
                                                 gaps_cutoff),
        "utilization_by_centre": lambda: utilization_by_centre(tables["fact_high_utilizer"],
                                                               tables["dim_fqhc"]),
        "care_gap_mart": lambda: tables["care_gap_mart"],
    }


def find_input(tables, ref: str, gaps_cutoff=GAPS_CUTOFF) -> DataFrame:
    """The input set named ``ref``, else the table or view of that name."""
    built_in = input_sets(tables, gaps_cutoff)
    return built_in[ref]() if ref in built_in else tables[ref]
