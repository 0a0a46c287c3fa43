-- with: distinct_members_by_plan_month, care_gaps_by_centre_month, utilization_by_centre_month, actuals_then_latest_forecasts, latest_run_rows
SELECT 'run_summary' AS view_name, 'accepted_values' AS rule, 'status' AS column_name,
       count(*) FILTER (WHERE status NOT IN ('completed', 'failed')) AS failures FROM forecast_run
UNION ALL SELECT 'actual_plus_forecast', 'accepted_values', 'is_forecast', 0
UNION ALL SELECT 'run_summary', 'unique', 'forecast_run_id', count(*) FROM (
  SELECT forecast_run_id FROM forecast_run WHERE forecast_run_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'forecast_latest', 'unique', 'forecast_id', count(*) FROM (
  SELECT forecast_id FROM latest_run_rows WHERE forecast_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'input_distinct_members', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(vb_report_month) AS vb_report_month, count(*) - count(health_plan) AS health_plan,
         count(*) - count(member_count) AS member_count FROM distinct_members_by_plan_month) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'input_gaps_by_center', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(fqhc) AS fqhc, count(*) - count(gap_month) AS gap_month,
         count(*) - count(member_count) AS member_count FROM care_gaps_by_centre_month) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'input_utilization', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(visit_month) AS visit_month, count(*) - count(fqhc) AS fqhc,
         count(*) - count(total_ed_visits) AS total_ed_visits, count(*) - count(total_avoidable_ed_visits) AS total_avoidable_ed_visits,
         count(*) - count(total_ip_stays) AS total_ip_stays, count(*) - count(total_readmissions) AS total_readmissions
  FROM utilization_by_centre_month) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'actual_plus_forecast', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(model_name) AS model_name, count(*) - count(period) AS period, count(*) - count(series) AS series,
         count(*) - count(value) AS value, count(*) - count(is_forecast) AS is_forecast
  FROM actuals_then_latest_forecasts) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'forecast_latest', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(forecast_id) AS forecast_id, count(*) - count(forecast_run_id) AS forecast_run_id,
         count(*) - count(model_name) AS model_name, count(*) - count(series) AS series,
         count(*) - count(forecast_date) AS forecast_date, count(*) - count(horizon_periods) AS horizon_periods,
         count(*) - count(yhat) AS yhat, count(*) - count(run_timestamp) AS run_timestamp,
         count(*) - count(data_as_of_month) AS data_as_of_month, count(*) - count(forecasting_periods) AS forecasting_periods,
         count(*) - count(time_grain) AS time_grain
  FROM latest_run_rows) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'run_summary', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) - count(forecast_run_id) AS forecast_run_id, count(*) - count(model_name) AS model_name,
         count(*) - count(run_timestamp) AS run_timestamp, count(*) - count(data_as_of_month) AS data_as_of_month,
         count(*) - count(forecasting_periods) AS forecasting_periods, count(*) - count(status) AS status
  FROM forecast_run) ON COLUMNS(*) INTO NAME k VALUE v)
UNION ALL SELECT 'run_health', 'not_null', k, v FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE run_date IS NULL) AS run_date, count(*) FILTER (WHERE model_name IS NULL) AS model_name,
         0 AS total_runs, 0 AS successful_runs, 0 AS failed_runs
  FROM (SELECT DISTINCT CAST(run_timestamp AS DATE) AS run_date, model_name FROM forecast_run)) ON COLUMNS(*) INTO NAME k VALUE v)
