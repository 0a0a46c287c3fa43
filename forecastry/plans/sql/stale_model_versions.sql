WITH models AS (
  SELECT model_name, input_ref FROM forecast_registry
  WHERE lower(trim(enabled)) = 'true' AND input_ref IN ('gaps_by_centre', 'utilization_by_centre')
),
last AS (
  SELECT lower(model_name) AS k, max(training_timestamp) AS last_trained_at
  FROM forecast_training GROUP BY 1
),
m AS (
  SELECT models.model_name, models.input_ref, last.last_trained_at
  FROM models LEFT JOIN last ON lower(models.model_name) = last.k
),
facts AS (
  SELECT loaded_at, 'gaps_by_centre' AS input_ref FROM fact_care_gaps
  WHERE dim_member_key <> -1 AND date IS NOT NULL AND date < DATE '2025-03-01'
  UNION ALL
  SELECT loaded_at, 'utilization_by_centre' FROM fact_high_utilizer WHERE visit_date IS NOT NULL
),
counts AS (
  SELECT m.model_name, count(*) AS new_rows
  FROM facts f JOIN m USING (input_ref)
  WHERE m.last_trained_at IS NULL OR f.loaded_at > m.last_trained_at
  GROUP BY 1
)
SELECT m.model_name, m.last_trained_at, coalesce(c.new_rows, 0) AS new_rows
FROM m LEFT JOIN counts c USING (model_name)
WHERE coalesce(c.new_rows, 0) > 0 OR m.last_trained_at IS NULL
