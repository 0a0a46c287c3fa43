-- with: bound_series
, models AS (
  SELECT model_name, lower(model_name) AS k FROM forecast_registry
  WHERE lower(trim(enabled)) = 'true'
),
labels AS (
  SELECT DISTINCT model_name, series FROM (
    SELECT model_name, series FROM bound_series
    UNION ALL
    SELECT m.model_name, o.series FROM forecast_output o JOIN models m ON lower(o.model_name) = m.k
  ) WHERE series IS NOT NULL
)
SELECT model_name, lower(series) AS series_lower, count(*) AS variants,
       list_sort(list(series)) AS labels
FROM labels GROUP BY 1, 2 HAVING count(*) > 1
