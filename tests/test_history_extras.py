"""Loading of service results, past states of the facts, and outliers, on small or filtered tables."""

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.context import fixed_context
from forecastry.operators import accuracy, registry
from forecastry.plans import history_jobs, service_results, sql
from forecastry.sources.store import ForecastStore
from forecastry.sources.tables import Tables
from tests.compare import assert_same

D = dt.date


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_data_impact_equals_forecasts_of_filtered_facts(spark, tables_root, folder):
    """Each past state is built on its own, by removing the facts that were not known."""
    base, parts = os.path.join(tables_root, folder), []
    con = duckdb.connect()
    for table in ("fact_care_gap_ff", "fact_high_utilizer", "care_gap_mart", "dim_fqhc"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    con.execute("""CREATE VIEW forecast_registry AS SELECT 'm' AS model_name, 'gaps_by_centre' AS input_ref, 'fqhc' AS series_colname,
        'gap_month' AS timestamp_colname, 'total_open_care_gaps' AS target_colname, 12 AS forecast_periods, 'monthly' AS time_grain, 'true' AS enabled""")
    for as_of in pd.date_range("2024-04-01", "2025-03-01", freq="MS"):
        for known, loaded in (("then", f"AND loaded_at < TIMESTAMP '{as_of}'"), ("now", "")):
            con.execute(f"""CREATE OR REPLACE VIEW fact_care_gaps AS SELECT * FROM read_parquet('{base}/fact_care_gaps.parquet')
                            WHERE date < TIMESTAMP '{as_of}' {loaded}""")
            parts.append(con.execute(sql.load("seasonal_trend_forecasts")).fetchdf().assign(as_of=as_of.date(), known=known))
    rows = pd.concat(parts)
    rows["forecast_date"] = pd.to_datetime(rows["forecast_date"]).dt.date
    want = rows.pivot_table(index=["as_of", "series", "forecast_date"], columns="known", values="yhat").reset_index()
    want = want.rename(columns={"then": "yhat_then", "now": "yhat_now"})[["as_of", "series", "forecast_date", "yhat_then", "yhat_now"]]
    got = history_jobs.late_data_forecast_impact(spark, base).toPandas()
    assert len(got) > 1000 and (got["yhat_then"] != got["yhat_now"]).any()
    assert_same(got, want)


def test_service_results_load_once(spark, tables_root, work_dir):
    t0 = dt.datetime(2024, 1, 1)
    months = [dt.datetime(2024, m, 1) for m in range(1, 5)]
    # Made-up service rows: the second of four months cannot be used, and one request has no usable row.
    rows = [("r1", "PLAN_MEMBER_COUNT_FC", '"a"', m, float("nan") if i == 1 else 1.5, None, None) for i, m in enumerate(months)]
    rows += [("r2", "plan_member_count_fc", None, t0, 1.0, None, None)]
    raw = spark.createDataFrame(rows, schemas.RAW_FORECAST)
    models = registry.parse_registry(Tables(spark, os.path.join(tables_root, "sf0.001"))["forecast_registry"])
    store = ForecastStore(spark, work_dir + "/store")

    def load(n, raw):
        return service_results.load_results(store, raw, models, fixed_context(), f"{work_dir}/rows{n}")

    assert sorted((r.forecast_date, r.horizon_periods, r.series) for r in load(1, raw).collect()) == [
        (D(2024, 1, 1), 1, "a"), (D(2024, 3, 1), 3, "a"), (D(2024, 4, 1), 4, "a")]
    kept = spark.read.parquet(work_dir + "/rows1").groupBy("clean", "reason").count().collect()
    assert sorted(map(str, map(tuple, kept))) == ["('false', 'nan_forecast', 1)", "('false', 'null_series', 1)", "('true', None, 3)"]
    more = raw.unionByName(raw.where("request_id = 'r1'").withColumn("request_id", F.lit("r3")))
    assert load(2, raw).count() == 0 and load(3, more).count() == 3
    runs = {r.forecast_run_id: (r.rows_inserted, r.data_as_of_month, r.forecasting_periods, r.time_grain) for r in store.read("forecast_run").collect()}
    assert runs == {"r1": (3, D(2023, 12, 1), 4, "monthly"), "r2": (0, D(2023, 12, 1), 1, "monthly"), "r3": (3, D(2023, 12, 1), 4, "monthly")}
    assert store.read("forecast_output").count() == 6


def test_a_load_that_stopped_before_its_run_row_is_finished(spark, work_dir):
    raw = spark.createDataFrame([("r", "m", "a", dt.datetime(2024, m, 1), 1.0, None, None) for m in (1, 2, 3)], schemas.RAW_FORECAST)
    models = spark.createDataFrame([], "model_name string, time_grain string")
    whole = ForecastStore(spark, work_dir + "/whole")
    service_results.load_results(whole, raw, models, fixed_context(), work_dir + "/a")
    part = ForecastStore(spark, work_dir + "/part")
    part.append("forecast_output", whole.read("forecast_output").where("horizon_periods < 3"))
    service_results.load_results(part, raw, models, fixed_context(), work_dir + "/b")
    for table in ("forecast_output", "forecast_run"):
        assert part.read(table).exceptAll(whole.read(table)).isEmpty() and part.read(table).count() == whole.read(table).count()


def test_the_last_forecast_before_an_actual_decides(spark):
    def run(i, as_of, status="completed"):
        return (i, "m", dt.datetime(2024, 1, 1), as_of, 1, "monthly", "forecast_output", status, 1, dt.datetime(2024, 1, 1), None, None, "u")

    def output(i, low, high, series="A"):
        return (i, i, "M", series, D(2024, 5, 1), 1, 5.0, low, high)

    runs = [run("old", D(2024, 2, 1)), run("last", D(2024, 4, 1)), run("last", D(2024, 4, 1)), run("same month", D(2024, 5, 1)),
            run("broken", D(2024, 4, 1), "Failed"), run("open", D(2024, 4, 15))]
    rows = [output("old", 0.0, 9.0), output("last", 6.0, 7.0), output("last", 6.0, 7.0), output("same month", 0.0, 9.0), output("broken", 0.0, 9.0),
            output("open", None, None), output("old", 5.0, 6.0, "b")]
    bound = spark.createDataFrame([("m", "a", D(2024, 5, 1), 5.0), ("m", "B", D(2024, 5, 1), 5.0)], schemas.SERIES)
    got = accuracy.outside_interval(spark.createDataFrame(rows, schemas.FORECAST_OUTPUT), spark.createDataFrame(runs, schemas.FORECAST_RUN),
                                    bound, spark.createDataFrame([("m",)], "model_name string")).collect()
    assert [(r.model_name, r.series, r.forecast_run_id) for r in got] == [("m", "a", "last")]
