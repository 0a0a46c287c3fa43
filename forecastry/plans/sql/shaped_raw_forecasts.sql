WITH x AS (
  SELECT request_id AS forecast_run_id, model_name, trim(series, '"') AS series,
         CAST(ts AS DATE) AS forecast_date, ts, forecast, lower_bound, upper_bound
  FROM raw_forecast
)
SELECT md5(forecast_run_id || '-' || model_name || '-' || series || '-'
           || strftime(forecast_date, '%Y-%m-%d')) AS forecast_id,
       forecast_run_id, model_name, series, forecast_date,
       CAST(row_number() OVER (PARTITION BY forecast_run_id, model_name, series
         ORDER BY ts, forecast NULLS FIRST, lower_bound NULLS FIRST, upper_bound NULLS FIRST) AS INTEGER)
         AS horizon_periods,
       round(forecast, 9) AS yhat, round(lower_bound, 9) AS yhat_lower,
       round(upper_bound, 9) AS yhat_upper
FROM x
