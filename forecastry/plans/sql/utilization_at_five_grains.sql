WITH f AS (
  SELECT d.fqhc, u.visit_date, u.total_ed_visits
  FROM fact_high_utilizer u LEFT JOIN dim_fqhc d ON u.dim_fqhc_key = d.dim_fqhc_key
  WHERE u.visit_date IS NOT NULL
),
g AS (
  SELECT 'daily' AS grain, fqhc, visit_date AS period, total_ed_visits FROM f
  UNION ALL SELECT 'weekly', fqhc, CAST(date_trunc('week', visit_date) AS DATE), total_ed_visits FROM f
  UNION ALL SELECT 'monthly', fqhc, CAST(date_trunc('month', visit_date) AS DATE), total_ed_visits FROM f
  UNION ALL SELECT 'quarterly', fqhc, CAST(date_trunc('quarter', visit_date) AS DATE), total_ed_visits FROM f
  UNION ALL SELECT 'yearly', fqhc, CAST(date_trunc('year', visit_date) AS DATE), total_ed_visits FROM f
)
SELECT grain, fqhc, period, CAST(sum(total_ed_visits) AS BIGINT) AS total_ed_visits, count(*) AS rows
FROM g GROUP BY 1, 2, 3
