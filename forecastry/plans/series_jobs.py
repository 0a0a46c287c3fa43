"""Jobs over the registry and the training input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grains import GRAINS, period_index, period_start
from ..operators import diagnostics as diag
from ..operators import forecaster, inputs, marts, registry as reg
from ..operators.global_model import global_forecast
from ..operators.outlook import best_method, year_end
from ..operators.series import scope_training
from ..operators.smoothing import smoothing_forecast
from ..session import fresh_work_dir, reuse
from ..sources.tables import Tables, read_registry_csv
from .common import bound_series, enabled_models_frame, enabled_specs, registry

SERIES_COLUMNS = ["model_name", "series", "period", "value"]
FORECAST_COLUMNS = ["model_name", "series", "forecast_date", "horizon_periods", "yhat",
                    "yhat_lower", "yhat_upper"]


def load_forecast_registry(spark: SparkSession, tables_dir: str, target: str | None = None,
                           seed_csv: str | None = None) -> DataFrame:
    """Validate the registry and publish it as a typed table; fails writing nothing."""
    t = Tables(spark, tables_dir)
    raw = read_registry_csv(spark, seed_csv) if seed_csv else t["forecast_registry"]
    typed = reg.validate_registry(reg.parse_registry(raw))
    target = target or fresh_work_dir(spark, "registry")
    typed.write.mode("errorifexists").parquet(target)
    return spark.read.schema(typed.schema).parquet(target)


def registry_select(spark: SparkSession, tables_dir: str, model_name: str | None = None) -> DataFrame:
    return reg.select_models(registry(Tables(spark, tables_dir)), model_name)


def series_bind(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return bound_series(t, enabled_specs(t)).select(*SERIES_COLUMNS)


def input_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.distinct_members(Tables(spark, tables_dir)["fact_care_gap_ff"])


def input_gaps_by_center(spark: SparkSession, tables_dir: str,
                         cutoff: str = inputs.GAPS_CUTOFF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inputs.gaps_by_centre(t["fact_care_gaps"], t["dim_fqhc"], cutoff)


def input_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inputs.utilization_by_centre(t["fact_high_utilizer"], t["dim_fqhc"])


def _scoped(t: Tables, min_points: int = 12) -> DataFrame:
    return scope_training(bound_series(t, enabled_specs(t)), min_points)


def training_scope(spark: SparkSession, tables_dir: str, min_points: int = 12) -> DataFrame:
    return _scoped(Tables(spark, tables_dir), min_points).select(*SERIES_COLUMNS)


def forecast_time_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilization summed by day, and from the daily sums at the four coarser grains."""
    t = Tables(spark, tables_dir)
    facts = inputs.attach_centre(t["fact_high_utilizer"].where(F.col("visit_date").isNotNull()),
                                 t["dim_fqhc"], "dim_fqhc_key")
    daily = facts.groupBy("fqhc", "visit_date").agg(
        F.sum("total_ed_visits").alias("total_ed_visits"), F.count(F.lit(1)).alias("rows"))
    per_grain = F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start("visit_date", g).alias("period"))
        for g in GRAINS]))
    return daily.select("fqhc", "total_ed_visits", "rows", per_grain.alias("g")).groupBy(
        "g.grain", "fqhc", "g.period").agg(
        F.sum("total_ed_visits").alias("total_ed_visits"), F.sum("rows").alias("rows"))


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.missing_periods(_scoped(Tables(spark, tables_dir)))


def short_series_report(spark: SparkSession, tables_dir: str, min_points: int = 12) -> DataFrame:
    t = Tables(spark, tables_dir)
    return diag.short_series(bound_series(t, enabled_specs(t)), min_points)


def duplicate_period_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return diag.duplicate_periods(bound_series(t, enabled_specs(t)))


def expected_forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    return diag.expected_rows(scope_training(bound_series(t, specs)), specs)


def series_label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels equal ignoring case, across a model's actuals and stored forecasts."""
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    actual = bound_series(t, specs).select("model_name", "series")
    # One row per enabled model: bounded by the registry size limit.
    names = F.broadcast(enabled_models_frame(spark, specs).select(
        "model_name", F.lower("model_name").alias("_k")))
    out = t["forecast_output"].select(F.lower("model_name").alias("_k"), "series").distinct()
    fc = out.join(names, "_k").select("model_name", "series")
    return diag.label_collisions(actual.unionByName(fc))


def top_centres_by_open_gaps(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, tables_dir)
    return diag.top_centres(inputs.gaps_by_centre(t["fact_care_gaps"], t["dim_fqhc"]), k)


def seasonal_trend_forecast(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    coef = forecaster.fit_seasonal_trend(scope_training(bound_series(t, specs)))
    return forecaster.predict(coef, {s.model_name: s.forecast_periods for s in specs}, level)


def forecast_with_best_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly or quarterly series by the seasonal trend or last year's value, whichever did better lately."""
    t = Tables(spark, tables_dir)
    specs = [s for s in enabled_specs(t) if s.grain in ("monthly", "quarterly")]
    return best_method(scope_training(bound_series(t, specs)), {s.model_name: s.forecast_periods for s in specs})


def year_end_utilization_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected full-year utilization per centre: the months known so far plus a forecast of the others."""
    t = Tables(spark, tables_dir)
    bound = reuse(bound_series(t, [s for s in enabled_specs(t) if s.grain == "monthly" and s.input_ref == "utilization_by_centre"]))
    return year_end(bound, scope_training(bound))


def exponential_smoothing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt-Winters forecasts of every trained series, weights tuned per series."""
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    out = smoothing_forecast(scope_training(bound_series(t, specs)), max(s.forecast_periods for s in specs))
    limit = F.create_map(*[x for s in specs for x in (F.lit(s.model_name), F.lit(s.forecast_periods))])
    return out.where(F.col("horizon_periods") <= F.element_at(limit, F.col("model_name")))


def learned_global_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled lag-regression per metric, forecasting each of its series."""
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    return global_forecast(scope_training(bound_series(t, specs)),
                           {s.model_name: s.forecast_periods for s in specs},
                           {s.model_name: s.grain for s in specs})


# ---- member-level series -------------------------------------------------

def member_series(facts: DataFrame, min_points: int = 12, cutoff=inputs.GAPS_CUTOFF) -> DataFrame:
    """Monthly open gaps per member, members with at least ``min_points`` months.

    ``last_month`` is the member's last month, whether or not its gaps are known.
    """
    kept = inputs.gaps_facts(facts, cutoff)
    monthly = kept.groupBy("dim_member_key", F.trunc("date", "month").alias("month")).agg(
        F.sum("total_open_care_gaps").alias("open_gaps"))
    own = Window.partitionBy("dim_member_key")
    return monthly.select("*", F.count(F.lit(1)).over(own).alias("_n"), F.max("month").over(own).alias("last_month")).where(
        F.col("_n") >= min_points).select(
        F.col("dim_member_key").cast("string").alias("series"), "month", "open_gaps", "last_month")


def member_gap_series_scope(spark: SparkSession, tables_dir: str, min_points: int = 12) -> DataFrame:
    return member_series(Tables(spark, tables_dir)["fact_care_gaps"], min_points).drop("last_month")


def member_forecast(series: DataFrame, horizon: int = 12) -> DataFrame:
    """``horizon`` months after each member's last month."""
    rows = series.select("series", "last_month", F.col("month").alias("period"),
                         F.col("open_gaps").cast("double").alias("value"),
                         F.lit("monthly").alias("time_grain"))
    coef = forecaster.fit_seasonal_trend(rows, keys=["series", "last_month"]).withColumns({
        "last_period": F.col("last_month"), "last_t": period_index("last_month", "monthly")})
    return forecaster.predict(coef, horizon, keys=["series"])


def member_level_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_forecast(member_series(Tables(spark, tables_dir)["fact_care_gaps"]))


# ---- marts ------------------------------------------------------------------

def build_care_gap_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marts.care_gap_mart(t["fact_care_gaps"], t["fact_high_utilizer"], t["dim_fqhc"])


def forward_fill_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.forward_fill_enrollment(Tables(spark, tables_dir)["fact_care_gap_ff"])


def forecaster_comparison(spark: SparkSession, tables_dir: str, holdout: int = 6) -> DataFrame:
    """Held-out error of the three forecasters per enabled model, best first."""
    from ..operators.comparison import compare_forecasters
    t = Tables(spark, tables_dir)
    specs = enabled_specs(t)
    return compare_forecasters(scope_training(bound_series(t, specs)),
                               {s.model_name: s.grain for s in specs}, holdout)


def series_coefficients_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope, season levels and residual spread of every trained series."""
    from ..operators.comparison import series_coefficients
    t = Tables(spark, tables_dir)
    return series_coefficients(forecaster.fit_seasonal_trend(
        scope_training(bound_series(t, enabled_specs(t)))))
