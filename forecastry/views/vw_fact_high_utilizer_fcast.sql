SELECT trunc(f.visit_date, 'MONTH') AS visit_month, d.fqhc, sum(f.total_ed_visits) AS total_ed_visits,
       sum(f.total_avoidable_ed_visits) AS total_avoidable_ed_visits,
       sum(f.total_ip_stays) AS total_ip_stays, sum(f.total_readmissions) AS total_readmissions
FROM fact_high_utilizer f LEFT JOIN dim_fqhc d ON f.dim_fqhc_key = d.dim_fqhc_key
WHERE f.visit_date IS NOT NULL
GROUP BY trunc(f.visit_date, 'MONTH'), d.fqhc
