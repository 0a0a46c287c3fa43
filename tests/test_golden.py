"""Hand-sized cases with known answers."""

import datetime as dt

import numpy as np
import pytest

from forecastry import schemas
from forecastry.operators import forecaster, quality, reports, series
from forecastry.operators.shaping import shape_raw_forecast

D = dt.date


def months(start: D, n: int) -> list[D]:
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(D(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def bound_rows(spark, rows, grain="monthly"):
    return spark.createDataFrame(
        [(m, s, p, v, grain) for m, s, p, v in rows],
        "model_name string, series string, period date, value double, time_grain string")


def test_history_threshold_keeps_series_with_twelve_rows(spark):
    ms = months(D(2023, 1, 1), 12)
    rows = [("m", "A", p, 1.0) for p in ms]
    rows += [("m", "B", p, 1.0) for p in ms[:11]]
    rows += [("m", None, p, 1.0) for p in ms]
    rows += [("m", "D", p, None if i == 3 else 1.0) for i, p in enumerate(ms)]
    bound = bound_rows(spark, rows)
    scoped = series.scope_training(bound, 12)
    assert sorted({r.series for r in scoped.collect()}) == ["A", "D"]
    assert scoped.count() == 24
    assert bound.count() == 47


def test_latest_run_prefers_newest_cutoff_then_time_then_id(spark):
    runs = [  # run, model, cutoff, run time
        ("r1", "m1", D(2024, 2, 1), dt.datetime(2024, 3, 1)),
        ("r2", "m1", D(2024, 2, 1), dt.datetime(2024, 3, 2)),
        ("r3", "m1", D(2024, 1, 1), dt.datetime(2024, 3, 3)),
        ("r4", "m1", D(2024, 3, 1), dt.datetime(2024, 3, 4)),
        ("r5", "m2", None, dt.datetime(2024, 3, 1)),
        ("r6", "m3", D(2024, 2, 1), dt.datetime(2024, 3, 1)),
        ("r7", "m3", D(2024, 2, 1), dt.datetime(2024, 3, 1)),
        ("r8", "m3", D(2024, 9, 1), dt.datetime(2024, 9, 2)),
    ]
    status = {"r8": "FAILED"}  # made-up run rows for the test
    run_df = spark.createDataFrame(
        [(r, m, t, c, 3, "monthly", "forecast_output", status.get(r, "completed"), 3, t, t, None, "u")
         for r, m, c, t in runs], schemas.FORECAST_RUN)
    out_rows = [(f"id-{r}", r, m, "s", D(2024, 4, 1), 1, 1.0, None, None)
                for r, m, _, _ in runs if r != "r4"]
    out_rows.append(out_rows[1])  # a retried batch left the same row twice
    out = spark.createDataFrame(out_rows, schemas.FORECAST_OUTPUT)
    latest = reports.latest_forecast(out, run_df)
    got = sorted((r.model_name, r.forecast_run_id) for r in latest.collect())
    assert got == [("m1", "r2"), ("m1", "r2"), ("m3", "r7")]


def test_report_cutoff_is_per_model(spark):
    actual = bound_rows(spark, [
        ("m", "North", D(2024, 1, 1), 1.0), ("m", "North", D(2024, 2, 1), 2.0),
        ("m", "North", D(2024, 3, 1), 3.0), ("m", "South", D(2024, 1, 1), 4.0),
        ("m", "South", D(2024, 2, 1), 5.0)])
    latest = spark.createDataFrame(
        [("a", "r", "m", "NORTH", D(2024, 3, 1), 1, 9.0, None, None, dt.datetime(2024, 3, 5), D(2024, 3, 1), 3, "monthly"),
         ("b", "r", "m", "NORTH", D(2024, 4, 1), 2, 9.0, None, None, dt.datetime(2024, 3, 5), D(2024, 3, 1), 3, "monthly"),
         ("c", "r", "m", "NORTH", D(2024, 5, 1), 3, 9.0, None, None, dt.datetime(2024, 3, 5), D(2024, 3, 1), 3, "monthly"),
         ("d", "r", "m", "South", D(2024, 3, 1), 1, 9.0, None, None, dt.datetime(2024, 3, 5), D(2024, 3, 1), 3, "monthly"),
         ("e", "r", "m", "South", D(2024, 4, 1), 2, 9.0, None, None, dt.datetime(2024, 3, 5), D(2024, 3, 1), 3, "monthly")],
        "forecast_id string, forecast_run_id string, model_name string, series string, "
        "forecast_date date, horizon_periods int, yhat double, yhat_lower double, yhat_upper double, "
        "run_timestamp timestamp_ntz, data_as_of_month date, forecasting_periods int, time_grain string")
    models = spark.createDataFrame([("m",)], "model_name string")
    rep = reports.actual_plus_forecast(actual, latest, models).collect()
    assert len(rep) == 8
    fc = sorted((r.series, r.period) for r in rep if r.is_forecast)
    assert fc == [("north", D(2024, 4, 1)), ("north", D(2024, 5, 1)), ("south", D(2024, 4, 1))]


def test_run_views(spark):
    t0 = dt.datetime(2024, 5, 1)
    rows = [("a", "completed", 24), ("b", "completed", 12), ("c", "failed", None), ("d", "running", 0)]
    runs = spark.createDataFrame(
        [(r, "m", t0, D(2024, 4, 1), 3, "monthly", "forecast_output", s, n,
          dt.datetime(2024, 5, 1, 0, 0, 0, 900000), dt.datetime(2024, 5, 1, 0, 0, 1, 100000), None, "u")
         for r, s, n in rows], schemas.FORECAST_RUN)
    h = reports.run_health(runs).collect()[0]
    assert (h.total_runs, h.successful_runs, h.failed_runs) == (4, 2, 1)
    assert (h.avg_rows_per_run, h.max_rows, h.min_rows) == (12.0, 24, 0)
    assert {r.runtime_seconds for r in reports.run_summary(runs).collect()} == {1}


def fit_predict(spark, ys, start=D(2021, 1, 1), h=12, grain="monthly"):
    rows = [("m", "s", p, float(y)) for p, y in zip(months(start, len(ys)), ys)]
    coef = forecaster.fit_seasonal_trend(bound_rows(spark, rows, grain))
    return sorted(forecaster.predict(coef, h).collect(), key=lambda r: r.horizon_periods)


def test_seasonal_fit_recovers_trend_plus_season(spark):
    ys = [100 + 2 * i + (10 if (i % 12) == 11 else 0) for i in range(36)]
    pred = fit_predict(spark, ys)
    assert pred[0].forecast_date == D(2024, 1, 1)
    assert pred[0].yhat == pytest.approx(172, abs=1e-9)
    assert pred[11].yhat == pytest.approx(204, abs=1e-9)
    assert pred[0].yhat_upper - pred[0].yhat < 1e-4


def test_trend_fallback_matches_least_squares(spark):
    ys = [10 + i + (1 if i % 2 == 0 else -1) for i in range(12)]
    pred = fit_predict(spark, ys)
    assert pred[0].yhat == pytest.approx(21.7273, abs=1e-4)
    assert (pred[0].yhat_lower, pred[0].yhat_upper) == pytest.approx((19.2328, 24.2218), abs=1e-4)
    assert pred[11].yhat == pytest.approx(32.2657, abs=1e-4)
    assert (pred[11].yhat_lower, pred[11].yhat_upper) == pytest.approx((28.4507, 36.0807), abs=1e-4)


def test_shaping_unquotes_numbers_and_keys(spark):
    raw = spark.createDataFrame([("r1", "m1", '"a"', dt.datetime(2024, 1, 1), 0.43, None, None)],
                                schemas.RAW_FORECAST)
    r = shape_raw_forecast(raw).collect()[0]
    assert (r.series, r.horizon_periods, r.yhat) == ("a", 1, 0.43)
    assert r.forecast_id == "bc50e577ff9ebd280cf9d63d32779219"
    assert shape_raw_forecast(raw, scale=0).collect()[0].yhat == 0.0


def test_quality_rules_on_a_small_column(spark):
    df = spark.createDataFrame([(1,), (1,), (-2,), (None,), (None,)], "x int")
    assert quality.not_null(df, "x").count() == 2
    assert [(r.x, r.occurrences) for r in quality.unique(df, "x").collect()] == [(1, 2)]
    assert quality.accepted_values(df, "x", [1]).count() == 1
    assert quality.expression_is_true(df, "x >= 0").count() == 1


@pytest.mark.parametrize("grain,m", [("quarterly", 4), ("weekly", 52), ("daily", 7), ("yearly", 1)])
def test_fit_matches_numpy_least_squares_at_every_grain(spark, grain, m):
    rng = np.random.default_rng(7)
    n = 3 * m + 5 if m > 1 else 9
    starts = {"quarterly": D(2019, 1, 1), "weekly": D(2021, 1, 4), "daily": D(2024, 1, 1),
              "yearly": D(2010, 1, 1)}
    step = {"quarterly": 91, "weekly": 7, "daily": 1, "yearly": 366}
    from forecastry.functions.grains import period_index, period_start
    raw = [starts[grain] + dt.timedelta(days=step[grain] * i) for i in range(n)]
    df = spark.createDataFrame([(d,) for d in raw], "d date").select(
        period_start("d", grain).alias("p"), period_index("d", grain).alias("t"))
    pts = sorted({(r.p, r.t) for r in df.collect()})
    ts = np.array([t for _, t in pts], dtype=float)
    ys = 5 + 0.3 * ts + rng.normal(0, 1, len(ts))
    rows = [("m", "s", p, float(y)) for (p, _), y in zip(pts, ys)]
    coef = forecaster.fit_seasonal_trend(bound_rows(spark, rows, grain))
    pred = sorted(forecaster.predict(coef, 3).collect(), key=lambda r: r.horizon_periods)
    seasons = (ts.astype(int) % m) if m > 1 else np.zeros(len(ts), int)
    use_m = m if m > 1 and all((seasons == s).sum() >= 2 for s in range(m)) else 1
    if use_m == 1:
        seasons = np.zeros(len(ts), int)
    x = np.column_stack([ts] + [(seasons == s).astype(float) for s in range(use_m)])
    beta, *_ = np.linalg.lstsq(x, ys, rcond=None)
    for r in pred:
        t = ts.max() + r.horizon_periods
        s = int(t) % use_m if use_m > 1 else 0
        expect = beta[0] * t + beta[1 + s]
        assert r.yhat == pytest.approx(expect, rel=1e-8, abs=1e-8)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper


def test_run_views_do_not_depend_on_the_session_time_zone(spark):
    t0 = dt.datetime(2024, 3, 10, 1, 59, 59)  # a daylight-saving change in some zones
    runs = spark.createDataFrame(
        [("a", "m", t0, D(2024, 2, 1), 3, "monthly", "forecast_output", "completed", 3,
          t0, t0 + dt.timedelta(hours=1, seconds=1), None, "u")], schemas.FORECAST_RUN)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = reports.run_summary(runs).collect()[0]
        h = reports.run_health(runs).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.runtime_seconds == 3601 and h.run_date == D(2024, 3, 10)


def test_shaping_numbers_horizons_without_gaps(spark):
    # Made-up service rows: two labels that unquote to the same series, one repeated date.
    t = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    raw = spark.createDataFrame(
        [("r", "m", '"a"', t[2], 3.0, None, None), ("r", "m", "a", t[0], 1.0, None, None),
         ("r", "m", '"a"', t[1], 2.0, None, None), ("r", "m", '"a"', t[1], 2.5, None, None),
         ("r2", "m", '"a"', t[2], 9.0, None, None)], schemas.RAW_FORECAST)
    got = sorted((r.forecast_run_id, r.forecast_date, r.horizon_periods)
                 for r in shape_raw_forecast(raw).collect())
    assert got == [("r", D(2024, 1, 1), 1), ("r", D(2024, 2, 1), 2), ("r", D(2024, 2, 1), 3),
                   ("r", D(2024, 3, 1), 4), ("r2", D(2024, 3, 1), 1)]
