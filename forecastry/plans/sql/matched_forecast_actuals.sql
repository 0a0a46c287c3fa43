-- with: bound_series
, models AS (
  SELECT model_name, lower(model_name) AS k FROM forecast_registry
  WHERE lower(trim(enabled)) = 'true'
),
actuals AS (
  SELECT model_name, lower(series) AS series, period, avg(value) AS actual
  FROM bound_series
  WHERE value IS NOT NULL AND series IS NOT NULL AND period IS NOT NULL
  GROUP BY 1, 2, 3
),
fc AS (
  SELECT m.model_name, lower(o.series) AS series, o.forecast_date AS period, o.horizon_periods,
         o.yhat, o.yhat_lower, o.yhat_upper
  FROM (SELECT DISTINCT * FROM forecast_output) o JOIN models m ON lower(o.model_name) = m.k
  WHERE NOT isnan(o.yhat)
)
SELECT fc.*, a.actual FROM fc JOIN actuals a USING (model_name, series, period)
