"""The choice between two forecasting methods, on series made for it."""

import datetime as dt

import pytest

from forecastry.operators.outlook import best_method


def test_the_method_with_the_smaller_recent_error_forecasts(spark):
    def month(i):
        return dt.date(2020 + i // 12, i % 12 + 1, 1)

    series = {  # made-up: a steady trend, a level that jumped and then repeats, and one too short to test
        "steady": [100.0 + 2 * i for i in range(48)],
        "jumped": [1000.0 * (i < 18) + 10.0 * (i % 12) for i in range(48)],
        "short": [5.0 + i for i in range(17)],
    }
    rows = [("m", s, month(i), y, "monthly") for s, values in series.items() for i, y in enumerate(values)]
    rows.append(("m", "steady", month(47), None, "monthly"))
    got = best_method(spark.createDataFrame(rows, "model_name string, series string, period date, value double, time_grain string"), {"m": 3}).collect()
    by = {(r.series, r.horizon_periods): r for r in got}
    assert len(got) == 9 and {r.series: r.method for r in got} == {"steady": "seasonal_trend", "jumped": "last_year", "short": "seasonal_trend"}
    assert by["steady", 1].yhat == pytest.approx(196) and by["steady", 1].trend_error == 0 and by["steady", 1].last_year_error == 24
    assert [by["jumped", h].yhat for h in (1, 2, 3)] == [0, 10, 20] and by["jumped", 2].forecast_date == month(49)
    assert by["jumped", 1].last_year_error == 0 < by["jumped", 1].trend_error
    assert by["short", 3].yhat == pytest.approx(24) and by["short", 1].trend_error is None
