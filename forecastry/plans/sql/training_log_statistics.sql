-- with: bound_series
, reg AS (
  SELECT * FROM forecast_registry WHERE lower(trim(enabled)) = 'true'
),
trained AS (
  SELECT DISTINCT model_name FROM (
    SELECT model_name, series FROM bound_series
    WHERE series IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
      AND (model_name, series) IN (
        SELECT model_name, series FROM bound_series WHERE series IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) >= 12)
  )
),
stats AS (
  SELECT model_name, count(*) AS training_rows, min(period) AS training_start_date,
         max(period) AS training_end_date
  FROM bound_series GROUP BY 1
)
SELECT r.model_name, 'ACTIVE' AS model_status, 'SEASONAL_TREND_OLS' AS model_type, r.input_ref,
       r.series_colname, r.timestamp_colname, r.target_colname, s.training_rows,
       s.training_start_date, s.training_end_date
FROM reg r JOIN stats s USING (model_name) JOIN trained USING (model_name)
