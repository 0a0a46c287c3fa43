"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.DateType(), T.TimestampNTZType(), T.BooleanType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Registry as stored: ``enabled`` is raw text until parsed.
REGISTRY_RAW = _struct(
    ("model_name", S), ("input_ref", S), ("series_colname", S), ("timestamp_colname", S),
    ("target_colname", S), ("forecast_periods", I), ("time_grain", S), ("enabled", S))
REGISTRY = _struct(
    ("model_name", S), ("input_ref", S), ("series_colname", S), ("timestamp_colname", S),
    ("target_colname", S), ("forecast_periods", I), ("time_grain", S), ("enabled", B))

DIM_FQHC = _struct(("dim_fqhc_key", I), ("fqhc", S), ("fqhc_short", S))
FACT_CARE_GAPS = _struct(
    ("dim_member_key", L), ("date", DT), ("dim_accountable_fqhc_key", I), ("measure_code", S),
    ("total_open_care_gaps", L), ("total_closed_care_gaps", L), ("open_care_gaps_count", L),
    ("closed_care_gaps_count", L), ("loaded_at", TS))
FACT_CARE_GAP_FF = _struct(("vb_report_month", DT), ("health_plan", S), ("dim_member_key", L))
FACT_HIGH_UTILIZER = _struct(
    ("dim_member_key", L), ("visit_date", DT), ("dim_fqhc_key", I), ("total_ed_visits", L),
    ("total_avoidable_ed_visits", L), ("total_ip_stays", L), ("total_readmissions", L),
    ("loaded_at", TS))
CARE_GAP_MART = _struct(
    ("fqhc_short", S), ("report_month", DT), ("backlog_open_care_gaps", L),
    ("eligible_open_care_gaps", L), ("eligible_closed_care_gaps", L), ("er_visit_count", L),
    ("closure_rate", D))

FORECAST_OUTPUT = _struct(
    ("forecast_id", S), ("forecast_run_id", S), ("model_name", S), ("series", S),
    ("forecast_date", DT), ("horizon_periods", I), ("yhat", D), ("yhat_lower", D),
    ("yhat_upper", D))
FORECAST_RUN = _struct(
    ("forecast_run_id", S), ("model_name", S), ("run_timestamp", TS), ("data_as_of_month", DT),
    ("forecasting_periods", I), ("time_grain", S), ("forecast_name", S), ("status", S),
    ("rows_inserted", L), ("start_timestamp", TS), ("end_timestamp", TS), ("error_message", S),
    ("executed_by", S))
FORECAST_TRAINING = _struct(
    ("model_name", S), ("forecast_model_fqn", S), ("training_timestamp", TS), ("model_status", S),
    ("model_type", S), ("input_ref", S), ("series_colname", S), ("timestamp_colname", S),
    ("target_colname", S), ("training_rows", L), ("training_start_date", DT),
    ("training_end_date", DT), ("created_by", S), ("model_database", S), ("model_schema", S))
RAW_FORECAST = _struct(
    ("request_id", S), ("model_name", S), ("series", S), ("ts", TS), ("forecast", D),
    ("lower_bound", D), ("upper_bound", D))

# Long series table shared by binding, scoping and fitting.
SERIES = _struct(("model_name", S), ("series", S), ("period", DT), ("value", D))

TABLES = {
    "forecast_registry": REGISTRY_RAW,
    "dim_fqhc": DIM_FQHC,
    "fact_care_gaps": FACT_CARE_GAPS,
    "fact_care_gap_ff": FACT_CARE_GAP_FF,
    "fact_high_utilizer": FACT_HIGH_UTILIZER,
    "care_gap_mart": CARE_GAP_MART,
    "forecast_output": FORECAST_OUTPUT,
    "forecast_run": FORECAST_RUN,
    "forecast_training": FORECAST_TRAINING,
    "raw_forecast": RAW_FORECAST,
}

MODEL_TYPE = "SEASONAL_TREND_OLS"
RUN_STATUSES = ("pending", "running", "completed", "failed")
OUTPUT_TABLE_NAME = "forecast_output"
