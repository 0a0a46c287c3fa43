SELECT 'failed-run-0001' AS forecast_run_id, model_name,
       TIMESTAMP '2025-07-01 02:00:00' AS run_timestamp, CAST(NULL AS DATE) AS data_as_of_month,
       forecast_periods AS forecasting_periods, time_grain, 'forecast_output' AS forecast_name,
       'failed' AS status, CAST(NULL AS BIGINT) AS rows_inserted,
       TIMESTAMP '2025-07-01 02:00:00' AS start_timestamp,
       TIMESTAMP '2025-07-01 02:00:00' AS end_timestamp,
       'forecast service call failed: timeout after 600 s' AS error_message,
       'forecast_service' AS executed_by
FROM forecast_registry
WHERE lower(model_name) = 'centre_open_gaps_fc' AND lower(trim(enabled)) = 'true'
