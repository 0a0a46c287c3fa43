-- with: bound_series, latest_run_rows
, actuals AS (
  SELECT model_name, lower(series) AS series, period, avg(value) AS actual FROM bound_series
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
)
SELECT a.model_name, a.series, count(*) AS pairs, avg(f.yhat) AS forecast_mean, avg(a.actual) AS year_ago_mean,
       CASE WHEN avg(a.actual) <> 0 THEN avg(f.yhat) / avg(a.actual) END AS ratio
FROM (SELECT DISTINCT * FROM latest_run_rows) f
JOIN actuals a ON lower(a.model_name) = lower(f.model_name) AND a.series = lower(f.series)
             AND a.period = CAST(f.forecast_date - INTERVAL 12 MONTH AS DATE)
WHERE NOT isnan(f.yhat)
GROUP BY 1, 2
