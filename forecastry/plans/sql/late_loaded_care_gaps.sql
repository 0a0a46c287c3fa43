WITH x AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
         loaded_at >= CAST(last_day(date) + INTERVAL 31 DAY AS TIMESTAMP) AS late
  FROM fact_care_gaps WHERE date IS NOT NULL
)
SELECT dim_accountable_fqhc_key, month, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(total_open_care_gaps) FILTER (WHERE late), 0) AS BIGINT) AS late_open_gaps,
       max(loaded_at) AS last_loaded_at
FROM x GROUP BY 1, 2
