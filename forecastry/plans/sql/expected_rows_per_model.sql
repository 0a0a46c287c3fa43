-- with: scoped_series
, trained AS (
  SELECT model_name, count(DISTINCT series) AS trained_series
  FROM scoped_series WHERE value IS NOT NULL GROUP BY 1
),
models AS (
  SELECT model_name, forecast_periods FROM forecast_registry WHERE lower(trim(enabled)) = 'true'
)
SELECT m.model_name, coalesce(t.trained_series, 0) AS trained_series, m.forecast_periods,
       coalesce(t.trained_series, 0) * m.forecast_periods AS expected_rows
FROM models m LEFT JOIN trained t USING (model_name)
