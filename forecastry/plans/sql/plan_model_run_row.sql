-- with: plan_model_forecast_batch
SELECT 'forecast-run-0001' AS forecast_run_id, 'plan_member_count_fc' AS model_name,
       TIMESTAMP '2025-07-01 01:00:00' AS run_timestamp,
       (SELECT max(vb_report_month) FROM fact_care_gap_ff) AS data_as_of_month,
       12 AS forecasting_periods, 'monthly' AS time_grain, 'forecast_output' AS forecast_name,
       'completed' AS status, (SELECT count(*) FROM plan_model_forecast_batch) AS rows_inserted,
       TIMESTAMP '2025-07-01 01:00:00' AS start_timestamp,
       TIMESTAMP '2025-07-01 01:00:00' AS end_timestamp, CAST(NULL AS VARCHAR) AS error_message,
       'forecast_service' AS executed_by
