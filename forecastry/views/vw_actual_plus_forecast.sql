, input_rows AS (
  SELECT 'members_by_plan' AS input_ref, map('vb_report_month', vb_report_month) AS days,
         map('health_plan', health_plan) AS labels, map('member_count', CAST(member_count AS DOUBLE)) AS targets
  FROM vw_fact_care_gap_ff_fcast
  UNION ALL
  SELECT 'gaps_by_centre', map('gap_month', gap_month), map('fqhc', fqhc),
         map('member_count', CAST(member_count AS DOUBLE),
             'total_open_care_gaps', CAST(total_open_care_gaps AS DOUBLE),
             'total_closed_care_gaps', CAST(total_closed_care_gaps AS DOUBLE),
             'open_care_gaps_count', CAST(open_care_gaps_count AS DOUBLE),
             'closed_care_gaps_count', CAST(closed_care_gaps_count AS DOUBLE))
  FROM vw_fact_care_gaps_fqhc_fcast
  UNION ALL
  SELECT 'utilization_by_centre', map('visit_month', visit_month), map('fqhc', fqhc),
         map('total_ed_visits', CAST(total_ed_visits AS DOUBLE),
             'total_avoidable_ed_visits', CAST(total_avoidable_ed_visits AS DOUBLE),
             'total_ip_stays', CAST(total_ip_stays AS DOUBLE),
             'total_readmissions', CAST(total_readmissions AS DOUBLE))
  FROM vw_fact_high_utilizer_fcast
  {other_inputs}
),
actuals AS (
  SELECT r.model_name, i.labels[r.series_colname] AS series, i.targets[r.target_colname] AS value,
         trunc(i.days[r.timestamp_colname],
               CASE lower(trim(r.time_grain)) WHEN 'weekly' THEN 'WEEK' WHEN 'monthly' THEN 'MONTH'
                                              WHEN 'quarterly' THEN 'QUARTER' WHEN 'yearly' THEN 'YEAR' END) AS start,
         CASE WHEN lower(trim(r.time_grain)) = 'daily' THEN i.days[r.timestamp_colname] END AS day
  FROM input_rows i JOIN forecast_registry r ON r.input_ref = i.input_ref
  WHERE lower(trim(r.enabled)) = 'true'
),
cutoffs AS (
  SELECT lower(model_name) AS model_key, max(coalesce(day, start)) AS last_period FROM actuals GROUP BY lower(model_name)
)
SELECT model_name, coalesce(day, start) AS period, lower(series) AS series, value, false AS is_forecast,
       CAST(NULL AS STRING) AS forecast_run_id, CAST(NULL AS TIMESTAMP_NTZ) AS forecast_created_timestamp,
       CAST(NULL AS DATE) AS data_as_of_month, CAST(NULL AS DOUBLE) AS yhat_lower, CAST(NULL AS DOUBLE) AS yhat_upper
FROM actuals
UNION ALL
SELECT f.model_name, f.forecast_date, lower(f.series), f.yhat, true, f.forecast_run_id, f.run_timestamp,
       f.data_as_of_month, f.yhat_lower, f.yhat_upper
FROM vw_forecast_output_latest f JOIN cutoffs c ON c.model_key = lower(f.model_name)
WHERE f.forecast_date > c.last_period
