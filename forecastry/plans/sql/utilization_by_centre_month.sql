SELECT CAST(date_trunc('month', f.visit_date) AS DATE) AS visit_month,
       d.fqhc,
       CAST(sum(f.total_ed_visits) AS BIGINT) AS total_ed_visits,
       CAST(sum(f.total_avoidable_ed_visits) AS BIGINT) AS total_avoidable_ed_visits,
       CAST(sum(f.total_ip_stays) AS BIGINT) AS total_ip_stays,
       CAST(sum(f.total_readmissions) AS BIGINT) AS total_readmissions
FROM fact_high_utilizer f
LEFT JOIN dim_fqhc d ON f.dim_fqhc_key = d.dim_fqhc_key
WHERE f.visit_date IS NOT NULL
GROUP BY 1, 2
