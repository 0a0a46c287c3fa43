SELECT 'forecast_run' AS table_name, 'status' AS column_name, status AS value,
       forecast_run_id AS row_id
FROM forecast_run
WHERE status IS NOT NULL AND status NOT IN ('pending', 'running', 'completed', 'failed')
UNION ALL
SELECT 'forecast_training', 'model_status', model_status, forecast_model_fqn
FROM forecast_training WHERE model_status IS NOT NULL AND model_status <> 'ACTIVE'
