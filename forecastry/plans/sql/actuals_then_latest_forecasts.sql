-- with: bound_series, latest_run_rows
, cutoffs AS (
  SELECT model_name, max(period) AS cutoff FROM bound_series GROUP BY model_name
)
SELECT model_name, period, lower(series) AS series, value, FALSE AS is_forecast,
       CAST(NULL AS VARCHAR) AS forecast_run_id, CAST(NULL AS TIMESTAMP) AS forecast_created_timestamp,
       CAST(NULL AS DATE) AS data_as_of_month, CAST(NULL AS DOUBLE) AS yhat_lower,
       CAST(NULL AS DOUBLE) AS yhat_upper
FROM bound_series
UNION ALL
SELECT l.model_name, l.forecast_date, lower(l.series), l.yhat, TRUE, l.forecast_run_id,
       l.run_timestamp, l.data_as_of_month, l.yhat_lower, l.yhat_upper
FROM latest_run_rows l JOIN cutoffs c ON lower(l.model_name) = lower(c.model_name)
WHERE l.forecast_date > c.cutoff
