SELECT 'not_null:forecast_id' AS rule, forecast_id, forecast_run_id, series FROM forecast_output WHERE forecast_id IS NULL
UNION ALL SELECT 'not_null:forecast_run_id', forecast_id, forecast_run_id, series FROM forecast_output WHERE forecast_run_id IS NULL
UNION ALL SELECT 'not_null:model_name', forecast_id, forecast_run_id, series FROM forecast_output WHERE model_name IS NULL
UNION ALL SELECT 'not_null:series', forecast_id, forecast_run_id, series FROM forecast_output WHERE series IS NULL
UNION ALL SELECT 'not_null:forecast_date', forecast_id, forecast_run_id, series FROM forecast_output WHERE forecast_date IS NULL
UNION ALL SELECT 'not_null:horizon_periods', forecast_id, forecast_run_id, series FROM forecast_output WHERE horizon_periods IS NULL
UNION ALL SELECT 'not_null:yhat', forecast_id, forecast_run_id, series FROM forecast_output WHERE yhat IS NULL
