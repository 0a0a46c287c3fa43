SELECT 'forecast_output' AS table_name, forecast_id AS value, count(*) AS occurrences
FROM forecast_output WHERE forecast_id IS NOT NULL GROUP BY forecast_id HAVING count(*) > 1
UNION ALL
SELECT 'forecast_run', forecast_run_id, count(*)
FROM forecast_run WHERE forecast_run_id IS NOT NULL GROUP BY forecast_run_id HAVING count(*) > 1
