SELECT d.fqhc, trunc(f.date, 'MONTH') AS gap_month, count(DISTINCT f.dim_member_key) AS member_count,
       sum(f.total_open_care_gaps) AS total_open_care_gaps,
       sum(f.total_closed_care_gaps) AS total_closed_care_gaps,
       sum(f.open_care_gaps_count) AS open_care_gaps_count,
       sum(f.closed_care_gaps_count) AS closed_care_gaps_count
FROM fact_care_gaps f LEFT JOIN dim_fqhc d ON f.dim_accountable_fqhc_key = d.dim_fqhc_key
WHERE f.dim_member_key <> -1 AND f.date < DATE '{gaps_cutoff}'
GROUP BY d.fqhc, trunc(f.date, 'MONTH')
