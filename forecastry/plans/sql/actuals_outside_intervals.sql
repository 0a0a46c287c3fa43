-- with: bound_series
, actuals AS (
  SELECT model_name, lower(series) AS series, period, avg(value) AS actual FROM bound_series
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
),
candidates AS (
  SELECT DISTINCT a.*, o.* EXCLUDE (model_name, series), r.data_as_of_month, r.run_timestamp
  FROM actuals a
  JOIN forecast_output o ON lower(o.model_name) = lower(a.model_name) AND lower(o.series) = a.series AND o.forecast_date = a.period
  JOIN forecast_run r USING (forecast_run_id)
  WHERE o.yhat_lower IS NOT NULL AND o.yhat_upper IS NOT NULL AND lower(r.status) <> 'failed' AND r.data_as_of_month < a.period
)
SELECT model_name, series, period, actual, yhat, yhat_lower, yhat_upper, forecast_run_id FROM (
  SELECT * FROM candidates QUALIFY rank() OVER (
    PARTITION BY model_name, series, period ORDER BY data_as_of_month DESC, run_timestamp DESC, forecast_run_id DESC) = 1)
WHERE actual < yhat_lower OR actual > yhat_upper
