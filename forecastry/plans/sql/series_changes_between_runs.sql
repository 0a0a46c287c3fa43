WITH times AS (
  SELECT forecast_run_id, max(run_timestamp) AS run_time
  FROM forecast_run WHERE lower(status) = 'completed' GROUP BY 1
),
series AS (SELECT DISTINCT model_name, forecast_run_id, series FROM forecast_output),
model_runs AS (
  SELECT DISTINCT s.model_name, s.forecast_run_id, t.run_time
  FROM series s JOIN times t USING (forecast_run_id)
),
chain AS (
  SELECT model_name, forecast_run_id,
         lag(forecast_run_id) OVER (PARTITION BY model_name ORDER BY run_time, forecast_run_id)
           AS previous_run_id
  FROM model_runs
),
pairs AS (SELECT * FROM chain WHERE previous_run_id IS NOT NULL),
cur AS (SELECT p.model_name, p.forecast_run_id, p.previous_run_id, s.series
        FROM pairs p JOIN series s ON s.model_name = p.model_name AND s.forecast_run_id = p.forecast_run_id),
prev AS (SELECT p.model_name, p.forecast_run_id, p.previous_run_id, s.series
         FROM pairs p JOIN series s ON s.model_name = p.model_name AND s.forecast_run_id = p.previous_run_id)
SELECT model_name, forecast_run_id, previous_run_id, series, 'added' AS change
FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT model_name, forecast_run_id, previous_run_id, series, 'dropped'
FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
