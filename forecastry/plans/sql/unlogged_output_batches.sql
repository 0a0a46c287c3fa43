SELECT forecast_run_id, model_name, count(*) AS rows, count(DISTINCT series) AS series,
       min(forecast_date) AS first_date, max(forecast_date) AS last_date,
       max(horizon_periods) AS max_horizon
FROM forecast_output
WHERE forecast_run_id NOT IN (SELECT forecast_run_id FROM forecast_run)
GROUP BY 1, 2
