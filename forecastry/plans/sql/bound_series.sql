WITH reg AS (
  SELECT model_name, input_ref, series_colname, timestamp_colname, target_colname,
         lower(trim(time_grain)) AS g
  FROM forecast_registry WHERE lower(trim(enabled)) = 'true'
),
members AS (
  SELECT vb_report_month, health_plan, count(DISTINCT dim_member_key) AS member_count
  FROM fact_care_gap_ff GROUP BY 1, 2
),
gaps AS (
  SELECT d.fqhc, CAST(date_trunc('month', f.date) AS DATE) AS gap_month,
         count(DISTINCT f.dim_member_key) AS member_count,
         sum(f.total_open_care_gaps) AS total_open_care_gaps,
         sum(f.total_closed_care_gaps) AS total_closed_care_gaps,
         sum(f.open_care_gaps_count) AS open_care_gaps_count,
         sum(f.closed_care_gaps_count) AS closed_care_gaps_count
  FROM fact_care_gaps f LEFT JOIN dim_fqhc d ON f.dim_accountable_fqhc_key = d.dim_fqhc_key
  WHERE f.dim_member_key <> -1 AND f.date IS NOT NULL AND f.date < DATE '2025-03-01'
  GROUP BY 1, 2
),
util AS (
  SELECT CAST(date_trunc('month', f.visit_date) AS DATE) AS visit_month, d.fqhc,
         sum(f.total_ed_visits) AS total_ed_visits,
         sum(f.total_avoidable_ed_visits) AS total_avoidable_ed_visits,
         sum(f.total_ip_stays) AS total_ip_stays, sum(f.total_readmissions) AS total_readmissions
  FROM fact_high_utilizer f LEFT JOIN dim_fqhc d ON f.dim_fqhc_key = d.dim_fqhc_key
  WHERE f.visit_date IS NOT NULL GROUP BY 1, 2
),
long AS (
  SELECT 'members_by_plan' AS input_ref, 'health_plan' AS scol, 'vb_report_month' AS tcol,
         'member_count' AS target, CAST(health_plan AS VARCHAR) AS series, vb_report_month AS d,
         CAST(member_count AS DOUBLE) AS value FROM members
  UNION ALL SELECT 'gaps_by_centre', 'fqhc', 'gap_month', 'member_count', fqhc, gap_month, CAST(member_count AS DOUBLE) FROM gaps
  UNION ALL SELECT 'gaps_by_centre', 'fqhc', 'gap_month', 'total_open_care_gaps', fqhc, gap_month, CAST(total_open_care_gaps AS DOUBLE) FROM gaps
  UNION ALL SELECT 'gaps_by_centre', 'fqhc', 'gap_month', 'total_closed_care_gaps', fqhc, gap_month, CAST(total_closed_care_gaps AS DOUBLE) FROM gaps
  UNION ALL SELECT 'gaps_by_centre', 'fqhc', 'gap_month', 'open_care_gaps_count', fqhc, gap_month, CAST(open_care_gaps_count AS DOUBLE) FROM gaps
  UNION ALL SELECT 'gaps_by_centre', 'fqhc', 'gap_month', 'closed_care_gaps_count', fqhc, gap_month, CAST(closed_care_gaps_count AS DOUBLE) FROM gaps
  UNION ALL SELECT 'utilization_by_centre', 'fqhc', 'visit_month', 'total_ed_visits', fqhc, visit_month, CAST(total_ed_visits AS DOUBLE) FROM util
  UNION ALL SELECT 'utilization_by_centre', 'fqhc', 'visit_month', 'total_avoidable_ed_visits', fqhc, visit_month, CAST(total_avoidable_ed_visits AS DOUBLE) FROM util
  UNION ALL SELECT 'utilization_by_centre', 'fqhc', 'visit_month', 'total_ip_stays', fqhc, visit_month, CAST(total_ip_stays AS DOUBLE) FROM util
  UNION ALL SELECT 'utilization_by_centre', 'fqhc', 'visit_month', 'total_readmissions', fqhc, visit_month, CAST(total_readmissions AS DOUBLE) FROM util
  UNION ALL SELECT 'care_gap_mart', 'fqhc_short', 'report_month', 'backlog_open_care_gaps', fqhc_short, report_month, CAST(backlog_open_care_gaps AS DOUBLE) FROM care_gap_mart
  UNION ALL SELECT 'care_gap_mart', 'fqhc_short', 'report_month', 'eligible_open_care_gaps', fqhc_short, report_month, CAST(eligible_open_care_gaps AS DOUBLE) FROM care_gap_mart
  UNION ALL SELECT 'care_gap_mart', 'fqhc_short', 'report_month', 'eligible_closed_care_gaps', fqhc_short, report_month, CAST(eligible_closed_care_gaps AS DOUBLE) FROM care_gap_mart
  UNION ALL SELECT 'care_gap_mart', 'fqhc_short', 'report_month', 'er_visit_count', fqhc_short, report_month, CAST(er_visit_count AS DOUBLE) FROM care_gap_mart
  UNION ALL SELECT 'care_gap_mart', 'fqhc_short', 'report_month', 'closure_rate', fqhc_short, report_month, CAST(closure_rate AS DOUBLE) FROM care_gap_mart
)
SELECT r.model_name, l.series,
       CAST(CASE r.g WHEN 'daily' THEN l.d
                     WHEN 'weekly' THEN date_trunc('week', l.d)
                     WHEN 'monthly' THEN date_trunc('month', l.d)
                     WHEN 'quarterly' THEN date_trunc('quarter', l.d)
                     WHEN 'yearly' THEN date_trunc('year', l.d) END AS DATE) AS period,
       l.value, r.g AS time_grain
FROM long l
JOIN reg r ON r.input_ref = l.input_ref AND r.series_colname = l.scol
          AND r.timestamp_colname = l.tcol AND r.target_colname = l.target
