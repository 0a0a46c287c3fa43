"""Streaming rollups equal their batch versions, also across restarts."""

import os

from pyspark.sql import functions as F

from forecastry.operators import inputs, reports
from forecastry.sources.tables import Tables
from forecastry.streaming import rollups
from forecastry.streaming.merges import UtilizationRollup
from tests.compare import assert_same


def land(df, col, folder, years):
    for y in years:
        df.where(F.year(col) == y).coalesce(1).write.parquet(os.path.join(folder, f"arrival-{y}"))


def test_gaps_stream_restarts_without_double_counting(spark, tables_root, work_dir):
    t = Tables(spark, os.path.join(tables_root, "sf0.001"))
    facts, dim = t["fact_care_gaps"], t["dim_fqhc"]
    years = sorted(r.y for r in facts.select(F.year("loaded_at").alias("y")).distinct().collect())
    src, state = os.path.join(work_dir, "src"), os.path.join(work_dir, "state")
    half = len(years) // 2
    land(facts, "loaded_at", src, years[:half])
    rollups.stream_gaps_by_centre(spark, src, dim, state)
    land(facts, "loaded_at", src, years[half:])
    rollups.stream_gaps_by_centre(spark, src, dim, state)
    got = rollups.stream_gaps_by_centre(spark, src, dim, state)  # nothing new: unchanged
    assert_same(got.toPandas(), inputs.gaps_by_centre(facts, dim).toPandas())


def test_run_health_stream_equals_batch(spark, tables_root, work_dir):
    runs = Tables(spark, os.path.join(tables_root, "sf0.001"))["forecast_run"]
    years = sorted(r.y for r in runs.select(F.year("run_timestamp").alias("y")).distinct().collect())
    src = os.path.join(work_dir, "src")
    land(runs, "run_timestamp", src, years)
    got = rollups.stream_run_health(spark, src, os.path.join(work_dir, "state"))
    assert_same(got.toPandas(), reports.run_health(runs).toPandas())


def test_latest_forecast_stream_waits_for_run_rows(spark, tables_root, work_dir):
    t = Tables(spark, os.path.join(tables_root, "sf0.001"))
    out, runs = t["forecast_output"], t["forecast_run"]
    osrc, rsrc, state = (os.path.join(work_dir, x) for x in ("o", "r", "state"))
    out.coalesce(1).write.parquet(os.path.join(osrc, "all"))
    empty = runs.limit(0)
    empty.write.parquet(os.path.join(rsrc, "none"))
    first = rollups.stream_latest_forecast(spark, osrc, rsrc, state)
    assert first.count() == 0  # no batch is visible before its run row arrives
    runs.coalesce(1).write.parquet(os.path.join(rsrc, "all"))
    got = rollups.stream_latest_forecast(spark, osrc, rsrc, state)
    assert_same(got.toPandas(), reports.latest_forecast(out, runs).toPandas())


def test_merges_are_order_free_and_idempotent(spark, tables_root, work_dir):
    t = Tables(spark, os.path.join(tables_root, "sf0.001"))
    facts, dim = t["fact_high_utilizer"], t["dim_fqhc"]
    days = sorted(r.d for r in facts.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    early = facts.where(F.to_date("loaded_at") <= days[len(days) // 2])  # whole load days only
    r = UtilizationRollup(spark, os.path.join(work_dir, "rollup"))
    r.merge(early, dim)
    r.merge(facts, dim)
    again = r.merge(facts, dim)
    assert_same(again.toPandas(), inputs.utilization_by_centre(facts, dim).toPandas())


def test_load_date_that_arrives_in_pieces_is_merged_whole(spark, tables_root, work_dir):
    t = Tables(spark, os.path.join(tables_root, "sf0.001"))
    facts, dim = t["fact_high_utilizer"], t["dim_fqhc"]
    noon = facts.where(F.pmod(F.xxhash64(*facts.columns), F.lit(2)) == 0)
    r = UtilizationRollup(spark, os.path.join(work_dir, "rollup"))
    r.merge(noon, dim)
    assert_same(r.merge(facts, dim).toPandas(), inputs.utilization_by_centre(facts, dim).toPandas())
