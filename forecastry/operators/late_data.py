"""Past states of the care-gap series: what was known at a date, beside what is known now.

Facts are aggregated once, by centre, month and the first of the dates at which
they count; every past state is a sum of those small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import forecaster
from .inputs import attach_centre, gaps_facts
from .shaping import DEFAULT_SCALE, round_value


def past_states(facts: DataFrame, dim: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Monthly open gaps per centre, ``(as_of, known, series, period, value)``.

    At each of ``dates``, facts dated before it count.  ``known`` is 'now' for all of them and 'then' for those
    that had also been loaded.  Centres without a name are left out.
    """
    days = F.array(*[F.lit(d) for d in sorted(dates)])
    kept = attach_centre(gaps_facts(facts, max(dates)), dim, "dim_accountable_fqhc_key").where(F.col("fqhc").isNotNull())
    sums = kept.groupBy(
        "fqhc", F.trunc("date", "month").alias("period"),
        F.array_min(F.filter(days, lambda d: d > F.col("date"))).alias("dated"),
        F.array_min(F.filter(days, lambda d: d.cast("timestamp_ntz") > F.col("loaded_at"))).alias("loaded"),
    ).agg(F.sum("total_open_care_gaps").alias("value"))
    each = sums.select("*", F.explode(F.filter(days, lambda d: d >= F.col("dated"))).alias("as_of"))
    sides = F.array_compact(F.array(F.lit("now"), F.when(F.col("as_of") >= F.col("loaded"), F.lit("then"))))
    return (each.select("as_of", F.explode(sides).alias("known"), F.col("fqhc").alias("series"), "period", "value")
            .groupBy("as_of", "known", "series", "period").agg(F.sum("value").cast("double").alias("value")))


def forecasts_then_and_now(states: DataFrame, horizon: int = 12, min_points: int = 12, scale: int = DEFAULT_SCALE) -> DataFrame:
    """Forecasts of both states side by side; NULL where a state has none."""
    keys = ["as_of", "known", "series"]
    months = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    scoped = states.withColumn("_months", months).where(F.col("_months") >= min_points).withColumn("time_grain", F.lit("monthly"))
    pred = forecaster.predict(forecaster.fit_seasonal_trend(scoped, keys), horizon, keys=keys)
    value = round_value("yhat", scale)
    return pred.groupBy("as_of", "series", "forecast_date").agg(
        F.max(F.when(F.col("known") == "then", value)).alias("yhat_then"),
        F.max(F.when(F.col("known") == "now", value)).alias("yhat_now"))
