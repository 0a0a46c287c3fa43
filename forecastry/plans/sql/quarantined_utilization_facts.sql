SELECT dim_member_key, visit_date, dim_fqhc_key, loaded_at, reason FROM (
  SELECT f.*,
    CASE WHEN visit_date IS NULL THEN 'null_date'
         WHEN dim_fqhc_key IS NULL THEN 'null_centre'
         WHEN dim_fqhc_key NOT IN (SELECT dim_fqhc_key FROM dim_fqhc) THEN 'unknown_centre'
         WHEN total_ed_visits IS NULL OR total_avoidable_ed_visits IS NULL
           OR total_ip_stays IS NULL OR total_readmissions IS NULL THEN 'null_count'
         WHEN total_ed_visits < 0 OR total_avoidable_ed_visits < 0 OR total_ip_stays < 0
           OR total_readmissions < 0 THEN 'negative_count'
         WHEN total_avoidable_ed_visits > total_ed_visits OR total_readmissions > total_ip_stays
           THEN 'inconsistent_count' END AS reason
  FROM fact_high_utilizer f
) WHERE reason IS NOT NULL
