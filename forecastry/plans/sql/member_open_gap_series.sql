WITH monthly AS (
  SELECT dim_member_key, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(total_open_care_gaps) AS BIGINT) AS open_gaps
  FROM fact_care_gaps
  WHERE dim_member_key <> -1 AND date IS NOT NULL AND date < DATE '2025-03-01'
  GROUP BY 1, 2
)
SELECT CAST(dim_member_key AS VARCHAR) AS series, month, open_gaps
FROM monthly
QUALIFY count(*) OVER (PARTITION BY dim_member_key) >= 12
