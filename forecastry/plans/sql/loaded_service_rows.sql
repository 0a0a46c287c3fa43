-- with: quarantined_raw_forecasts
, numbered AS (
  SELECT *, trim(series, '"') AS label,
         CAST(dense_rank() OVER (PARTITION BY request_id, model_name, trim(series, '"') ORDER BY ts) AS INTEGER) AS horizon_periods
  FROM raw_forecast
)
SELECT md5(request_id || '-' || model_name || '-' || label || '-' || strftime(ts, '%Y-%m-%d')) AS forecast_id,
       request_id AS forecast_run_id, model_name, label AS series, CAST(ts AS DATE) AS forecast_date, horizon_periods,
       round(forecast, 9) AS yhat, round(lower_bound, 9) AS yhat_lower, round(upper_bound, 9) AS yhat_upper
FROM numbered n
WHERE NOT EXISTS (SELECT 1 FROM quarantined_raw_forecasts q WHERE q.request_id = n.request_id AND q.model_name = n.model_name
                  AND q.series IS NOT DISTINCT FROM n.series AND q.ts = n.ts)
