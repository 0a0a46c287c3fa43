SELECT DISTINCT r.forecast_run_id, m.model_name, r.run_timestamp, r.status, r.executed_by, r.forecasting_periods,
       m.forecast_periods AS registry_periods
FROM forecast_run r JOIN forecast_registry m ON lower(m.model_name) = lower(r.model_name)
WHERE r.forecasting_periods <> m.forecast_periods
