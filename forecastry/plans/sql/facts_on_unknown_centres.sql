SELECT 'care_gaps' AS source, dim_accountable_fqhc_key AS centre_key, count(*) AS rows,
       min(date) AS first_date, max(date) AS last_date
FROM fact_care_gaps
WHERE dim_accountable_fqhc_key IS NULL
   OR dim_accountable_fqhc_key NOT IN (SELECT dim_fqhc_key FROM dim_fqhc)
GROUP BY 2
UNION ALL
SELECT 'utilization', dim_fqhc_key, count(*), min(visit_date), max(visit_date)
FROM fact_high_utilizer
WHERE dim_fqhc_key IS NULL OR dim_fqhc_key NOT IN (SELECT dim_fqhc_key FROM dim_fqhc)
GROUP BY 2
