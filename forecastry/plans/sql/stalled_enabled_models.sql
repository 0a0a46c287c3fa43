WITH done AS (
  SELECT lower(model_name) AS k, max(run_timestamp) AS last_completed_at
  FROM forecast_run WHERE lower(trim(status)) = 'completed' GROUP BY 1
),
models AS (
  SELECT model_name, lower(model_name) AS k FROM forecast_registry
  WHERE lower(trim(enabled)) = 'true'
)
SELECT m.model_name, d.last_completed_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(d.last_completed_at))
                  / 86400000000.0) AS BIGINT) AS days_since
FROM models m LEFT JOIN done d USING (k)
WHERE d.last_completed_at IS NULL
   OR d.last_completed_at < TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 35 DAY
