WITH cases AS (
  SELECT dim_member_key, measure_code, date_trunc('month', date) AS month,
         CASE WHEN bool_or(open_care_gaps_count > 0) THEN 'open' WHEN bool_or(closed_care_gaps_count > 0) THEN 'closed' END AS gap_status
  FROM fact_care_gaps WHERE dim_member_key <> -1 AND date < DATE '2025-03-01' GROUP BY 1, 2, 3
),
followed AS (
  SELECT c.*, coalesce(sum(v.total_ed_visits), 0) AS ed, coalesce(sum(v.total_avoidable_ed_visits), 0) AS avoidable
  FROM cases c LEFT JOIN fact_high_utilizer v ON v.dim_member_key = c.dim_member_key
       AND v.visit_date >= c.month + INTERVAL 1 MONTH AND v.visit_date < c.month + INTERVAL 4 MONTH
  WHERE gap_status IS NOT NULL GROUP BY ALL
)
SELECT measure_code, gap_status, count(*) AS cases, CAST(sum(ed) AS BIGINT) AS ed_visits,
       CAST(sum(avoidable) AS BIGINT) AS avoidable_ed_visits, sum(ed) / count(*) AS visits_per_case
FROM followed GROUP BY 1, 2
