"""Models brought up to date load by load equal models trained afresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forecastry.plans import incremental, series_jobs
from forecastry.plans.common import enabled_specs
from forecastry.sources.store import ForecastStore
from forecastry.sources.tables import Tables
from tests.compare import assert_same


def fresh(spark, base):
    names = [s.model_name for s in enabled_specs(Tables(spark, base)) if s.input_ref in incremental.MONTH]
    return series_jobs.seasonal_trend_forecast(spark, base).where(F.col("model_name").isin(names)).toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_loads_give_the_forecasts_of_the_whole_tables(spark, tables_root, folder):
    base = os.path.join(tables_root, folder)
    assert_same(incremental.update_models_from_new_facts(spark, base).toPandas(), fresh(spark, base))


def test_loads_apply_once_in_any_steps(spark, tables_root, work_dir):
    base, root, early = os.path.join(tables_root, "sf0.001"), work_dir + "/store", work_dir + "/early"
    day = dt.date(2023, 6, 1)
    for table in ("fact_care_gaps", "fact_high_utilizer"):
        Tables(spark, base)[table].where(F.col("loaded_at") < F.lit(day)).write.parquet(f"{early}/{table}.parquet")
    for table in ("forecast_registry", "dim_fqhc", "fact_care_gap_ff", "care_gap_mart"):
        Tables(spark, base)[table].write.parquet(f"{early}/{table}.parquet")
    first = incremental.update_models_from_new_facts(spark, base, root, until=day).toPandas()
    assert_same(first, fresh(spark, early))
    for _ in range(2):  # the second call finds nothing new
        assert_same(incremental.update_models_from_new_facts(spark, base, root).toPandas(), fresh(spark, base))
    logged = ForecastStore(spark, root).own("forecast_training")
    loads = logged.select("model_name", F.substring_index("forecast_model_fqn", "_", -1)).collect()
    assert len(loads) == len(set(loads)) > 100
