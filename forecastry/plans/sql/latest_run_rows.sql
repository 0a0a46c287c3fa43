WITH batches AS (
  SELECT DISTINCT forecast_run_id, model_name FROM forecast_output
),
candidates AS (
  SELECT b.model_name, r.forecast_run_id, r.run_timestamp, r.data_as_of_month,
         r.forecasting_periods, r.time_grain
  FROM batches b JOIN forecast_run r USING (forecast_run_id)
  WHERE r.data_as_of_month IS NOT NULL AND lower(r.status) <> 'failed'
),
winners AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY model_name
                             ORDER BY data_as_of_month DESC, run_timestamp DESC,
                                      forecast_run_id DESC, forecasting_periods DESC,
                                      time_grain DESC) = 1
)
SELECT o.forecast_id, o.forecast_run_id, o.model_name, o.series, o.forecast_date,
       o.horizon_periods, o.yhat, o.yhat_lower, o.yhat_upper,
       w.run_timestamp, w.data_as_of_month, w.forecasting_periods, w.time_grain
FROM forecast_output o JOIN winners w USING (model_name, forecast_run_id)
