SELECT forecast_run_id, model_name, run_timestamp, data_as_of_month, forecasting_periods, status, rows_inserted,
       86400L * datediff(end_timestamp, start_timestamp)
         + 3600 * (hour(end_timestamp) - hour(start_timestamp)) + 60 * (minute(end_timestamp) - minute(start_timestamp))
         + second(end_timestamp) - second(start_timestamp) AS runtime_seconds,
       executed_by, error_message
FROM forecast_run
ORDER BY run_timestamp DESC NULLS FIRST
