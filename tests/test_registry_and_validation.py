"""Registry rules and fact validation on small rows with odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecastry import schemas
from forecastry.operators import registry as reg
from forecastry.operators import validation

D = dt.date


def raw_registry(spark, rows):
    return spark.createDataFrame(rows, schemas.REGISTRY_RAW)


def row(name, periods=12, grain="monthly", enabled="true"):
    return (name, "members_by_plan", "health_plan", "vb_report_month", "member_count", periods, grain,
            enabled)


def test_enabled_text_is_trimmed_and_lower_cased(spark):
    # Made-up registry rows with messy enabled flags.
    r = reg.parse_registry(raw_registry(spark, [row("a", enabled=" TRUE "), row("b", enabled="no"),
                                                row("c", enabled="True"), row("d", enabled=None)]))
    assert {x.model_name: x.enabled for x in r.collect()} == {"a": True, "b": False, "c": True,
                                                               "d": False}


@pytest.mark.parametrize("rows", [
    [row("Model_A"), row("model_a")],
    [row("a", periods=0)],
    [row("a", periods=None)],
    [row("a", grain="hourly")],
])
def test_bad_registries_are_rejected(spark, rows):
    with pytest.raises(ValueError):
        reg.validate_registry(reg.parse_registry(raw_registry(spark, rows)))


def test_select_by_name_ignores_case_and_keeps_spelling(spark):
    r = reg.parse_registry(raw_registry(spark, [row("Centre_A"), row("b", enabled="false")]))
    assert [s.model_name for s in reg.model_specs(r, "centre_a")] == ["Centre_A"]
    with pytest.raises(LookupError):
        reg.model_specs(r, "b")
    with pytest.raises(LookupError):
        reg.model_specs(r, "zzz")


def test_registry_csv_seed_reads_with_declared_schema(spark, work_dir):
    import os
    p = os.path.join(work_dir, "seed.csv")
    with open(p, "w") as f:
        f.write("model_name,input_ref,series_colname,timestamp_colname,target_colname,"
                "forecast_periods,time_grain,enabled\n")
        f.write("m1,members_by_plan,health_plan,vb_report_month,member_count,12,monthly, True \n")
    from forecastry.sources.tables import read_registry_csv
    r = reg.parse_registry(read_registry_csv(spark, p)).collect()[0]
    assert (r.model_name, r.forecast_periods, r.enabled) == ("m1", 12, True)


def test_care_gap_reasons_take_the_first_failing_check(spark, work_dir):
    dim = spark.createDataFrame([(1, "A", "FC01")], schemas.DIM_FQHC)
    ts = dt.datetime(2024, 2, 1)
    # Made-up fact rows for the test, each broken in one more way than the next.
    rows = [
        (None, D(2024, 1, 5), 1, "m", 1, 1, 1, 1, ts),   # null member and more
        (-1, None, 1, "m", 1, 1, 1, 1, ts),             # unknown member, also no date
        (5, None, 1, "m", 1, 1, 1, 1, ts),
        (5, D(2024, 1, 5), None, "m", 1, 1, 1, 1, ts),
        (5, D(2024, 1, 5), 88, "m", 1, 1, 1, 1, ts),
        (5, D(2024, 1, 5), 1, "m", None, 1, 1, 1, ts),
        (5, D(2024, 1, 5), 1, "m", 1, 1, -1, 1, ts),
        (5, D(2024, 1, 5), 1, "m", 1, 1, 1, 1, ts),     # clean
        (5, D(2024, 1, 5), 1, "m", 1, 1, 1, 1, ts),     # clean repeat stays clean
    ]
    facts = spark.createDataFrame(rows, schemas.FACT_CARE_GAPS)
    checked = validation.care_gap_reasons(facts, dim)
    written = validation.written_apart(checked.coalesce(1), work_dir + "/facts")
    clean, bad = written.where("clean"), written.where("not clean")
    assert [r.reason for r in bad.orderBy(F.monotonically_increasing_id()).collect()] == [
        "null_member", "unknown_member", "null_date", "null_centre", "unknown_centre", "null_total",
        "negative_count"]
    assert clean.count() + bad.count() == facts.count()


def test_enrollment_repeats_and_plan_variants(spark):
    # Made-up enrollment rows with repeats, a case variant, a mid-month date and blanks.
    rows = [(D(2024, 1, 1), "Plan A", 1), (D(2024, 1, 1), "Plan A", 1), (D(2024, 1, 1), "Plan A", 1),
            (D(2024, 1, 1), "PLAN A ", 2), (D(2024, 1, 1), "Plan A", 3), (D(2024, 1, 15), "Plan A", 4),
            (None, "Plan A", 5), (D(2024, 1, 1), "  ", 6), (D(2024, 1, 1), "Plan A", None)]
    ff = spark.createDataFrame(rows, schemas.FACT_CARE_GAP_FF)
    bad = validation.enrollment_reasons(ff).where(F.col("reason").isNotNull())
    got = sorted((r.dim_member_key, r.reason) for r in bad.collect() if r.dim_member_key is not None)
    assert got == [(1, "repeated_row"), (1, "repeated_row"), (2, "plan_variant"), (4, "not_month_start"),
                   (5, "null_month"), (6, "null_plan")]
    assert bad.where(F.col("dim_member_key").isNull()).first().reason == "null_member"


def test_raw_forecast_reasons(spark):
    ts = dt.datetime(2025, 1, 1)
    nan = float("nan")
    # Made-up service rows, each with one defect.
    rows = [("r", "m", '""', ts, 1.0, 0.0, 2.0), ("r", "m", '"a"', ts, nan, 0.0, 2.0),
            ("r", "m", '"b"', ts, 1.0, None, 2.0), ("r", "m", '"c"', ts, 5.0, 0.0, 2.0),
            ("r", "m", '"d"', ts, 1.0, 0.0, 2.0), ("r", "m", "d", ts, 1.5, 0.0, 2.0),
            ("r", "m", '"e"', ts, 1.0, None, None)]
    raw = spark.createDataFrame(rows, schemas.RAW_FORECAST)
    bad = validation.raw_forecast_reasons(raw).where(F.col("reason").isNotNull())
    got = sorted((r.series, r.reason) for r in bad.collect())
    assert got == [('""', "null_series"), ('"a"', "nan_forecast"), ('"b"', "bound_half_null"),
                   ('"c"', "inverted_bounds"), ('"d"', "duplicate_period"), ("d", "duplicate_period")]


def test_first_copies_are_not_broadcast(spark, capsys):
    rows = spark.range(100).selectExpr("id % 60 as k")  # its size is known to be small, like that of compressed files
    flagged = validation.first_copies(rows, ["k"])
    flagged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert flagged.where("_first").count() == 60 and flagged.count() == 100
