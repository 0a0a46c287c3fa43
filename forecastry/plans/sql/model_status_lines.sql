WITH reg AS (
  SELECT model_name, coalesce(lower(trim(enabled)) = 'true', FALSE) AS enabled,
         lower(model_name) AS k FROM forecast_registry
),
tr AS (
  SELECT lower(model_name) AS k, count(*) AS trainings, max(training_timestamp) AS last_trained_at
  FROM forecast_training GROUP BY 1
),
ru AS (
  SELECT lower(model_name) AS k, count(*) AS runs,
         count(*) FILTER (WHERE lower(status) = 'completed') AS completed_runs,
         arg_max(run_timestamp, (run_timestamp, forecast_run_id, status)) AS last_run_at,
         arg_max(status, (run_timestamp, forecast_run_id, status)) AS last_run_status
  FROM forecast_run GROUP BY 1
)
SELECT r.model_name, r.enabled, coalesce(t.trainings, 0) AS trainings, t.last_trained_at,
       coalesce(u.runs, 0) AS runs, u.last_run_at, u.last_run_status,
       coalesce(u.completed_runs, 0) AS completed_runs
FROM reg r LEFT JOIN tr t USING (k) LEFT JOIN ru u USING (k)
