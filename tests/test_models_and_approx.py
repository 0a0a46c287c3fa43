"""Forecasters, backtest, approximate aggregates and marts."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.operators import accuracy, forecaster, marts
from forecastry.operators.global_model import global_forecast
from forecastry.operators.smoothing import smoothing_forecast
from forecastry.plans import series_jobs
from forecastry.sources.tables import Tables

D = dt.date


def month(i, start=2018):
    return D(start + i // 12, i % 12 + 1, 1)


def seasonal_rows(spark, n_series=6, n=60, noise=0.5, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n_series):
        level, slope = 50 + 10 * k, 0.2 * (k % 3)
        season = rng.normal(0, 5, 12)
        for i in range(n):
            rows.append(("m", f"s{k}", month(i), float(level + slope * i + season[i % 12]
                                                        + rng.normal(0, noise)), "monthly"))
    return spark.createDataFrame(
        rows, "model_name string, series string, period date, value double, time_grain string")


def holdout_mae(spark, fit_fn, rows, h=12):
    last = rows.agg(F.max("period")).first()[0]
    cut = D(last.year - 1, last.month, 1)
    train = rows.where(F.col("period") <= cut)
    test = rows.where(F.col("period") > cut).select("model_name", "series",
                                                    F.col("period").alias("forecast_date"), "value")
    pred = fit_fn(train, h)
    j = pred.join(test, ["model_name", "series", "forecast_date"])
    assert j.count() == test.count()
    return j.select(F.avg(F.abs(F.col("yhat") - F.col("value")))).first()[0]


def naive_mae(rows, h=12):
    pdf = rows.toPandas().sort_values(["series", "period"])
    errs = []
    for _, g in pdf.groupby("series"):
        y = g["value"].to_numpy()
        errs += list(np.abs(y[-h:] - y[-h - 1]))
    return float(np.mean(errs))


def test_exponential_smoothing_beats_naive_on_held_out_year(spark):
    rows = seasonal_rows(spark)
    mae = holdout_mae(spark, lambda tr, h: smoothing_forecast(tr, h), rows)
    assert mae < 0.5 * naive_mae(rows)


def test_global_forecaster_beats_naive_on_held_out_year(spark):
    rows = seasonal_rows(spark)
    mae = holdout_mae(spark, lambda tr, h: global_forecast(tr, h, ["m"]), rows)
    assert mae < naive_mae(rows)


def test_seasonal_trend_beats_naive_on_held_out_year(spark):
    rows = seasonal_rows(spark)
    def fit(train, h):
        return forecaster.predict(forecaster.fit_seasonal_trend(train), h)
    assert holdout_mae(spark, fit, rows) < 0.5 * naive_mae(rows)


def test_backtest_matches_one_fit_per_origin(spark):
    rows = seasonal_rows(spark, n_series=3, n=30)
    got = accuracy.backtest(rows, origins=3, horizon=2)
    periods = sorted({r.period for r in rows.select("period").distinct().collect()})
    origins = periods[-4:-1]
    expected = []
    for o in origins:
        train = rows.where(F.col("period") <= o)
        pred = forecaster.predict(forecaster.fit_seasonal_trend(train), 2)
        act = rows.select("model_name", "series", F.col("period").alias("forecast_date"),
                          F.col("value").alias("actual"))
        for r in pred.join(act, ["model_name", "series", "forecast_date"]).collect():
            expected.append((r.series, o, r.horizon_periods, round(r.yhat, 9), round(r.actual, 9)))
    got_rows = sorted((r.series, r.origin, r.horizon_periods, round(r.yhat, 9), round(r.actual, 9))
                      for r in got.collect())
    assert got_rows == sorted(expected)


def test_member_forecasts_do_not_depend_on_other_members(spark, tables_root):
    facts = Tables(spark, os.path.join(tables_root, "sf0.001"))["fact_care_gaps"]
    scope = series_jobs.member_series(facts)
    members = [r.series for r in scope.select("series").distinct().orderBy("series").limit(3).collect()]
    alone = series_jobs.member_forecast(scope.where(F.col("series") == members[0]))
    together = series_jobs.member_forecast(scope.where(F.col("series").isin(members)))
    a = sorted((r.horizon_periods, r.yhat) for r in alone.collect())
    b = sorted((r.horizon_periods, r.yhat) for r in together.where(F.col("series") == members[0]).collect())
    assert a == b and len(a) == 12


def test_forward_fill_carries_plan_into_gaps(spark):
    rows = [(D(2024, 1, 1), "A", 1), (D(2024, 4, 1), "B", 1), (D(2024, 2, 1), "A", 2),
            (None, "A", 3), (D(2024, 1, 1), None, 4)]
    ff = spark.createDataFrame(rows, schemas.FACT_CARE_GAP_FF)
    got = sorted((r.dim_member_key, r.vb_report_month, r.health_plan, r.carried)
                 for r in marts.forward_fill_enrollment(ff).collect())
    assert got == [(1, D(2024, 1, 1), "A", False), (1, D(2024, 2, 1), "A", True),
                   (1, D(2024, 3, 1), "A", True), (1, D(2024, 4, 1), "B", False),
                   (2, D(2024, 2, 1), "A", False)]


def test_rebuilt_mart_rates(spark):
    dim = spark.createDataFrame([(1, "A", "FC01")], schemas.DIM_FQHC)
    ts = dt.datetime(2024, 2, 1)
    gaps = spark.createDataFrame(
        [(5, D(2024, 1, 3), 1, "m", 4, 1, 1, 0, ts), (6, D(2024, 1, 9), 1, "m", 2, 3, 0, 1, ts),
         (7, D(2024, 2, 1), 1, "m", 0, 0, 0, 0, ts)], schemas.FACT_CARE_GAPS)
    util = spark.createDataFrame([(5, D(2024, 1, 2), 1, 3, 1, 0, 0, ts)], schemas.FACT_HIGH_UTILIZER)
    got = {r.report_month: r for r in marts.care_gap_mart(gaps, util, dim).collect()}
    jan, feb = got[D(2024, 1, 1)], got[D(2024, 2, 1)]
    assert (jan.backlog_open_care_gaps, jan.eligible_open_care_gaps, jan.eligible_closed_care_gaps,
            jan.er_visit_count) == (6, 1, 1, 3)
    assert jan.closure_rate == pytest.approx(0.5)
    assert feb.closure_rate is None and feb.er_visit_count is None


def test_forecaster_comparison_ranks_three_forecasters_per_model(spark):
    from forecastry.operators.comparison import compare_forecasters
    rows = seasonal_rows(spark, n_series=4, n=48)
    got = compare_forecasters(rows, {"m": "monthly"}, holdout=6).collect()
    assert sorted(r.forecaster for r in got) == ["exponential_smoothing", "global_lag_regression",
                                                  "seasonal_trend"]
    assert sorted(r.rank for r in got) == [1, 2, 3]
    assert all(r.n == 4 * 6 for r in got)
    best = min(got, key=lambda r: r.rank)
    assert best.mae == min(r.mae for r in got)


def test_forward_fill_keeps_every_fresh_record_and_one_row_per_member_month(spark, tables_root):
    ff = Tables(spark, os.path.join(tables_root, "sf0.001"))["fact_care_gap_ff"]
    out = marts.forward_fill_enrollment(ff)
    keys = ["dim_member_key", "vb_report_month"]
    assert out.groupBy(*keys).count().where("count > 1").count() == 0
    fresh = ff.where(F.col("dim_member_key").isNotNull() & F.col("vb_report_month").isNotNull()
                     & F.col("health_plan").isNotNull()).select(*keys).distinct()
    assert fresh.join(out.where(~F.col("carried")).select(*keys), keys, "left_anti").count() == 0
    assert out.where(~F.col("carried")).count() == fresh.count()


def test_finer_grains_sum_to_coarser_ones(spark, tables_root):
    g = series_jobs.forecast_time_grains(spark, os.path.join(tables_root, "sf0.01"))
    from forecastry.functions.grains import period_start
    for fine, coarse in (("daily", "monthly"), ("monthly", "quarterly"), ("quarterly", "yearly")):
        rolled = (g.where(F.col("grain") == fine)
                  .groupBy("fqhc", period_start("period", coarse).alias("period"))
                  .agg(F.sum("total_ed_visits").alias("v"), F.sum("rows").alias("n")))
        target = g.where(F.col("grain") == coarse).select("fqhc", "period",
                                                          F.col("total_ed_visits").alias("v"),
                                                          F.col("rows").alias("n"))
        on = [rolled["fqhc"].eqNullSafe(target["fqhc"]), rolled["period"] == target["period"]]
        j = rolled.join(target, on, "full").collect()
        assert j and all(r[2] == r[6] and r[3] == r[7] for r in j)


def test_short_histories_are_forecast_by_every_forecaster(spark):
    # Made-up series: one model with 13 months, one with two and one with a single month.
    rows = [("a", f"s{s}", f"{2023 + m // 12}-{m % 12 + 1:02d}-01", float(s * 10 + m)) for s in range(1, 6) for m in range(13)]
    rows += [("b", "two", "2024-01-01", 4.0), ("b", "two", "2024-02-01", 6.0), ("c", "one", "2024-01-01", 3.0)]
    scoped = spark.createDataFrame(rows, "model_name string, series string, day string, value double").selectExpr(
        "model_name", "series", "cast(day as date) as period", "value", "'monthly' as time_grain")
    for found in (global_forecast(scoped, 2, ["a", "b", "c"]), smoothing_forecast(scoped, 2),
                  forecaster.predict(forecaster.fit_seasonal_trend(scoped), 2)):
        got = found.where("yhat is not null and not isnan(yhat)").groupBy("model_name").count().collect()
        assert {r.model_name: r["count"] for r in got} == {"a": 10, "b": 2, "c": 2}
