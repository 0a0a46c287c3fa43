"""A metric added to the registry works like the others and leaves them alone."""

import os

import pytest
from pyspark.sql import functions as F

from forecastry.operators.registry import ModelSpec
from forecastry.plans import forecasting, metrics
from forecastry.sources.store import ForecastStore


def test_a_new_metric_over_a_view(spark, tables_root, work_dir):
    base, root = os.path.join(tables_root, "sf0.001"), work_dir + "/s"
    # Made-up visits of two sites over two years; one site is known for three months only.
    rows = [(s, f"202{y}-{m:02d}-01", float(m)) for s, most in (("North", 12), ("South", 3)) for y in (3, 4) for m in range(1, 13) if m + 12 * (y - 3) <= 2 * most]
    spark.createDataFrame(rows, "place string, seen_in string, n double").withColumn("seen_in", F.to_date("seen_in")).createOrReplaceTempView("site_counts")
    spec = ModelSpec("Site_Visits", "site_counts", "place", "seen_in", "n", 2, "monthly", True)
    report = metrics.add_metric(spark, base, spec, root).collect()
    assert sorted((str(r.period), r.series, r.value) for r in report if r.is_forecast) == [("2025-01-01", "north", 1.0), ("2025-02-01", "north", 2.0)]
    assert sum(not r.is_forecast for r in report) == len(rows) and {r.model_name for r in report} == {"Site_Visits"}
    assert forecasting.forecast_model(spark, base, "site_visits", 1, root).count() == 1
    store = ForecastStore(spark, root)
    assert {r.model_name for r in store.read("forecast_run").collect()} == {"Site_Visits"}
    for name, periods in (("SITE_VISITS", 2), ("other", 0)):  # a name in use, a horizon below one
        with pytest.raises(ValueError):
            metrics.register_model(ForecastStore(spark, root, base=base), ModelSpec(name, "site_counts", "place", "seen_in", "n", periods, "monthly", True))
    assert store.read("forecast_registry").count() == 1
