"""The care-gap mart's unnamed site and the reading back of publications."""

import datetime as dt

from pyspark.sql.types import StructType

from forecastry import schemas
from forecastry.operators.marts import care_gap_mart
from forecastry.operators.reports import LATEST_COLUMNS
from forecastry.plans.forecasting import current_publication, publish


def test_sites_without_a_code_have_one_row_a_month(spark):
    day = dt.date(2024, 5, 3)
    gaps = spark.createDataFrame([(1, day, 99, 4, 3, 1)], "dim_member_key long, date date, dim_accountable_fqhc_key int, "
                                 "total_open_care_gaps long, open_care_gaps_count long, closed_care_gaps_count long")
    visits = spark.createDataFrame([(day, 99, 7)], "visit_date date, dim_fqhc_key int, total_ed_visits long")
    dim = spark.createDataFrame([(1, "FC01")], "dim_fqhc_key int, fqhc_short string")
    rows = care_gap_mart(gaps, visits, dim, None).collect()
    assert [tuple(r) for r in rows] == [(None, dt.date(2024, 5, 1), 4, 3, 1, 7, 0.25)]


def test_publications_keep_numeric_names_and_may_be_empty(spark, work_dir):
    types = {f.name: f for f in [*schemas.FORECAST_RUN, *schemas.FORECAST_OUTPUT]}
    kind = StructType([types[c] for c in LATEST_COLUMNS])
    row = tuple("007" if c == "model_name" else None for c in LATEST_COLUMNS)
    publish(spark.createDataFrame([row], kind), work_dir + "/a")
    assert [r.model_name for r in current_publication(spark, work_dir + "/a").collect()] == ["007"]
    publish(spark.createDataFrame([], kind), work_dir + "/b")
    assert current_publication(spark, work_dir + "/b").count() == 0
