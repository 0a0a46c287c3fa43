WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vb_report_month, health_plan, dim_member_key) AS copy
  FROM fact_care_gap_ff
),
spellings AS (
  SELECT health_plan, lower(trim(health_plan)) AS norm, count(*) AS n
  FROM fact_care_gap_ff WHERE health_plan IS NOT NULL GROUP BY 1
),
preferred AS (
  SELECT norm, arg_min(health_plan, (-n, health_plan)) AS preferred FROM spellings GROUP BY 1
),
x AS (
  SELECT n.*, p.preferred,
    CASE WHEN vb_report_month IS NULL THEN 'null_month'
         WHEN day(vb_report_month) <> 1 THEN 'not_month_start'
         WHEN health_plan IS NULL OR trim(health_plan) = '' THEN 'null_plan'
         WHEN dim_member_key IS NULL THEN 'null_member'
         WHEN copy > 1 THEN 'repeated_row'
         WHEN health_plan <> p.preferred THEN 'plan_variant' END AS reason
  FROM numbered n LEFT JOIN preferred p ON lower(trim(n.health_plan)) = p.norm
)
SELECT vb_report_month, health_plan, dim_member_key, reason FROM x WHERE reason IS NOT NULL
