SELECT DISTINCT * FROM forecast_output
WHERE forecast_run_id NOT IN (SELECT forecast_run_id FROM forecast_run)
