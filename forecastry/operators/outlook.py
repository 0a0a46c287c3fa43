"""Outlooks for planning: growth over a year, full-year totals, and the better of two simple methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.grains import add_periods_by, period_index, period_index_by, season_length_by
from ..functions.sizing import sized_broadcast
from . import forecaster
from .accuracy import actual_means
from .inputs import gaps_facts

SERIES = ["model_name", "series"]


def year_over_year(latest: DataFrame, bound: DataFrame, model_names: DataFrame) -> DataFrame:
    """Mean latest forecast per series beside the mean actual of the same dates a year earlier."""
    names = sized_broadcast(model_names.select(F.col("model_name").alias("_reg"), F.lower("model_name").alias("_k")))
    fc = latest.distinct().where(~F.isnan("yhat")).join(names, F.lower("model_name") == F.col("_k")).select(
        F.col("_reg").alias("model_name"), F.lower("series").alias("series"), F.add_months("forecast_date", -12).alias("period"), "yhat")
    ago = F.avg("actual")
    return fc.join(actual_means(forecaster.usable_rows(bound)), [*SERIES, "period"]).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("yhat").alias("forecast_mean"), ago.alias("year_ago_mean"),
        F.when(ago != 0, F.avg("yhat") / ago).alias("ratio"))


def last_year_values(rows: DataFrame) -> DataFrame:
    """Per series, the mean of the latest period of each season (``by_season``) and of all (``newest``)."""
    means = rows.groupBy(*SERIES, "time_grain", "period").agg(F.avg("value").alias("y")).withColumn("t", period_index_by("period", "time_grain"))
    per_season = means.groupBy(*SERIES, F.pmod("t", season_length_by("time_grain")).alias("s")).agg(F.max(F.struct("t", "y")).alias("v"))
    return per_season.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("s", "v.y"))).alias("by_season"), F.max("v")["y"].alias("newest"))


def both_methods(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` rows (series keys, time_grain, t) with ``trend`` and ``last_year``, both fitted on ``rows``."""
    model = forecaster.fit_seasonal_trend(rows).drop("time_grain")
    season = F.pmod("t", season_length_by("time_grain"))
    return wanted.join(model, SERIES).join(last_year_values(rows), SERIES).select(
        *wanted.columns, forecaster.value_at("t").alias("trend"), F.coalesce(F.element_at("by_season", season), "newest").alias("last_year"))


def best_method(scoped: DataFrame, periods: dict[str, int], held_out: int = 6, min_points: int = 12) -> DataFrame:
    """Forecast each series by the method with the smaller error on its last ``held_out`` periods.

    The methods are the seasonal trend, which also wins ties, and last year's value.  Series with fewer than
    ``min_points`` rows before those periods aren't tested and follow the trend.
    """
    rows = forecaster.usable_rows(scoped).select(*SERIES, "time_grain", "period", "value")
    newest = Window.partitionBy(*SERIES).orderBy(F.desc("period"))
    ranked = rows.withColumn("_nth", F.dense_rank().over(newest)).withColumn(
        "_before", F.count_if(F.col("_nth") > held_out).over(Window.partitionBy(*SERIES))).where(F.col("_before") >= min_points)
    test = ranked.where(F.col("_nth") <= held_out).groupBy(*SERIES, "time_grain", "period").agg(F.avg("value").alias("actual"))
    test = test.withColumn("t", period_index_by("period", "time_grain"))
    errors = both_methods(ranked.where(F.col("_nth") > held_out), test).groupBy(*SERIES).agg(
        *[F.round(F.avg(F.abs(F.col(m) - F.col("actual"))), 6).alias(f"{m}_error") for m in ("trend", "last_year")])

    horizon = F.element_at(F.create_map(*[F.lit(x) for kv in periods.items() for x in kv]), F.col("model_name"))
    ahead = rows.groupBy(*SERIES, "time_grain").agg(F.max("period").alias("_last")).select(
        "*", F.explode(F.sequence(F.lit(1), horizon)).alias("horizon_periods")).withColumn(
        "t", period_index_by("_last", "time_grain") + F.col("horizon_periods"))
    trend = F.coalesce(F.col("trend_error") <= F.col("last_year_error"), F.lit(True))
    return both_methods(rows, ahead).join(errors, SERIES, "left").select(
        *SERIES, add_periods_by("_last", "time_grain", F.col("horizon_periods")).alias("forecast_date"), "horizon_periods",
        F.when(trend, F.col("trend")).otherwise(F.col("last_year")).alias("yhat"),
        F.when(trend, "seasonal_trend").otherwise("last_year").alias("method"), "trend_error", "last_year_error")


def year_end(bound: DataFrame, scoped: DataFrame) -> DataFrame:
    """Totals per monthly series for the year of the model's last known month: known, forecast, expected, and last year's."""
    known = sized_broadcast(bound.groupBy("model_name").agg(F.max("period").alias("_known")))
    year = F.year("_known")

    def total(when):
        return F.coalesce(F.sum(F.when(when, F.col("value"))), F.lit(0.0))

    sums = bound.join(known, "model_name").groupBy(*SERIES).agg(
        total(F.year("period") == year).alias("actual_total"), total(F.year("period") == year - 1).alias("last_year_total"))
    model = forecaster.fit_seasonal_trend(scoped).join(known, "model_name")
    this, december = period_index("_known", "monthly"), 12 * year + 11
    left = F.when(this < december, F.sequence(this + 1, december.cast("long")))
    ahead = model.select("*", F.explode_outer(left).alias("t")).groupBy(*SERIES, year.alias("year")).agg(
        F.coalesce(F.sum(forecaster.value_at("t")), F.lit(0.0)).alias("forecast_total"))
    return ahead.join(sums, SERIES).select(
        *SERIES, "year", "actual_total", "forecast_total", (F.col("actual_total") + F.col("forecast_total")).alias("expected_total"), "last_year_total")


def visits_after_gaps(gaps: DataFrame, visits: DataFrame, months: int = 3, **cutoff) -> DataFrame:
    """Emergency visits in the ``months`` after members' gaps were open or closed, per measure.

    A case is a member, a measure and a month; it is open if any of its rows is.  Repeated gap rows change nothing.
    """
    def any_of(column: str):
        return F.max(F.coalesce(F.col(column) > 0, F.lit(False)))

    cases = gaps_facts(gaps, **cutoff).groupBy("dim_member_key", "measure_code", F.trunc("date", "month").alias("month")).agg(
        F.when(any_of("open_care_gaps_count"), "open").when(any_of("closed_care_gaps_count"), "closed").alias("gap_status"))
    counts = ["total_ed_visits", "total_avoidable_ed_visits"]
    monthly = visits.where(F.col("visit_date").isNotNull()).groupBy("dim_member_key", F.trunc("visit_date", "month").alias("_visited")).agg(
        *[F.sum(c).alias(c) for c in counts])
    # Every month of visits follows the cases of the months before it.
    after = monthly.select("dim_member_key", F.explode(F.array(*[F.add_months("_visited", -i) for i in range(1, months + 1)])).alias("month"),
                           *counts).groupBy("dim_member_key", "month").agg(*[F.sum(c).alias(c) for c in counts])
    n, ed = F.count(F.lit(1)), F.coalesce(F.sum("total_ed_visits"), F.lit(0))
    return cases.where(F.col("gap_status").isNotNull()).join(after, ["dim_member_key", "month"], "left").groupBy("measure_code", "gap_status").agg(
        n.alias("cases"), ed.alias("ed_visits"), F.coalesce(F.sum("total_avoidable_ed_visits"), F.lit(0)).alias("avoidable_ed_visits"),
        (ed / n).alias("visits_per_case"))
