WITH times AS (
  SELECT forecast_run_id, max(run_timestamp) AS run_time FROM forecast_run GROUP BY 1
),
per_run AS (
  SELECT o.model_name, o.series, o.forecast_date, o.forecast_run_id, avg(o.yhat) AS yhat
  FROM (SELECT DISTINCT * FROM forecast_output) o
  GROUP BY 1, 2, 3, 4
),
x AS (
  SELECT p.*, t.run_time,
         lag(p.forecast_run_id) OVER w AS previous_run_id, lag(p.yhat) OVER w AS previous_yhat
  FROM per_run p JOIN times t USING (forecast_run_id)
  WINDOW w AS (PARTITION BY p.model_name, p.series, p.forecast_date
               ORDER BY t.run_time, p.forecast_run_id)
)
SELECT model_name, series, forecast_date, forecast_run_id, previous_run_id, yhat, previous_yhat,
       yhat - previous_yhat AS revision
FROM x WHERE previous_run_id IS NOT NULL
