SELECT d.fqhc,
       CAST(date_trunc('month', f.date) AS DATE) AS gap_month,
       count(DISTINCT f.dim_member_key) AS member_count,
       CAST(sum(f.total_open_care_gaps) AS BIGINT) AS total_open_care_gaps,
       CAST(sum(f.total_closed_care_gaps) AS BIGINT) AS total_closed_care_gaps,
       CAST(sum(f.open_care_gaps_count) AS BIGINT) AS open_care_gaps_count,
       CAST(sum(f.closed_care_gaps_count) AS BIGINT) AS closed_care_gaps_count
FROM fact_care_gaps f
LEFT JOIN dim_fqhc d ON f.dim_accountable_fqhc_key = d.dim_fqhc_key
WHERE f.dim_member_key <> -1 AND f.date IS NOT NULL AND f.date < DATE '2025-03-01'
GROUP BY 1, 2
