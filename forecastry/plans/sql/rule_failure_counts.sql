SELECT 'forecast_output' AS table_name, 'not_null' AS rule, 'forecast_id' AS column_name, count(*) FILTER (WHERE forecast_id IS NULL) AS failures FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'forecast_run_id', count(*) FILTER (WHERE forecast_run_id IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'model_name', count(*) FILTER (WHERE model_name IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'series', count(*) FILTER (WHERE series IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'forecast_date', count(*) FILTER (WHERE forecast_date IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'horizon_periods', count(*) FILTER (WHERE horizon_periods IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'not_null', 'yhat', count(*) FILTER (WHERE yhat IS NULL) FROM forecast_output
UNION ALL SELECT 'forecast_output', 'unique', 'forecast_id', (SELECT count(*) FROM (SELECT forecast_id FROM forecast_output WHERE forecast_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'forecast_run', 'not_null', 'forecast_run_id', count(*) FILTER (WHERE forecast_run_id IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'run_timestamp', count(*) FILTER (WHERE run_timestamp IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'forecast_name', count(*) FILTER (WHERE forecast_name IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'start_timestamp', count(*) FILTER (WHERE start_timestamp IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'unique', 'forecast_run_id', (SELECT count(*) FROM (SELECT forecast_run_id FROM forecast_run WHERE forecast_run_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'forecast_run', 'accepted_values', 'status', count(*) FILTER (WHERE status NOT IN ('pending', 'running', 'completed', 'failed')) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'expression', 'rows_inserted', count(*) FILTER (WHERE rows_inserted < 0) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'rows_inserted', count(*) FILTER (WHERE status = 'completed' AND rows_inserted IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_run', 'not_null', 'data_as_of_month', count(*) FILTER (WHERE status = 'completed' AND data_as_of_month IS NULL) FROM forecast_run
UNION ALL SELECT 'forecast_training', 'not_null', 'model_name', count(*) FILTER (WHERE model_name IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'forecast_model_fqn', count(*) FILTER (WHERE forecast_model_fqn IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'training_timestamp', count(*) FILTER (WHERE training_timestamp IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'model_status', count(*) FILTER (WHERE model_status IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'model_type', count(*) FILTER (WHERE model_type IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'input_ref', count(*) FILTER (WHERE input_ref IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'series_colname', count(*) FILTER (WHERE series_colname IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'timestamp_colname', count(*) FILTER (WHERE timestamp_colname IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'target_colname', count(*) FILTER (WHERE target_colname IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'training_rows', count(*) FILTER (WHERE training_rows IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'training_start_date', count(*) FILTER (WHERE training_start_date IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'training_end_date', count(*) FILTER (WHERE training_end_date IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'created_by', count(*) FILTER (WHERE created_by IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'model_database', count(*) FILTER (WHERE model_database IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'not_null', 'model_schema', count(*) FILTER (WHERE model_schema IS NULL) FROM forecast_training
UNION ALL SELECT 'forecast_training', 'accepted_values', 'model_status', count(*) FILTER (WHERE model_status <> 'ACTIVE') FROM forecast_training
UNION ALL SELECT 'forecast_training', 'accepted_values', 'model_type', count(*) FILTER (WHERE model_type <> 'SEASONAL_TREND_OLS') FROM forecast_training
