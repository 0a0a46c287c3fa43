, batches AS (SELECT DISTINCT model_name, forecast_run_id FROM forecast_output),
winners AS (
  SELECT b.model_name,
         max(struct(r.data_as_of_month, r.run_timestamp, r.forecast_run_id, r.forecasting_periods, r.time_grain)) AS run
  FROM batches b JOIN forecast_run r ON r.forecast_run_id = b.forecast_run_id
  WHERE r.data_as_of_month IS NOT NULL AND lower(r.status) <> 'failed'
  GROUP BY b.model_name
)
SELECT o.forecast_id, o.forecast_run_id, o.model_name, o.series, o.forecast_date, o.horizon_periods,
       o.yhat, o.yhat_lower, o.yhat_upper,
       w.run.run_timestamp, w.run.data_as_of_month, w.run.forecasting_periods, w.run.time_grain
FROM forecast_output o JOIN winners w ON w.model_name = o.model_name AND w.run.forecast_run_id = o.forecast_run_id
