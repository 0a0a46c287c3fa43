SELECT forecast_run_id, model_name, run_timestamp, data_as_of_month, forecasting_periods, status,
       rows_inserted,
       date_diff('second', date_trunc('second', start_timestamp),
                 date_trunc('second', end_timestamp)) AS runtime_seconds,
       executed_by, error_message
FROM forecast_run
ORDER BY run_timestamp DESC NULLS FIRST
