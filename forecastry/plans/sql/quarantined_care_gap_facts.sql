SELECT dim_member_key, date, dim_accountable_fqhc_key, loaded_at, reason FROM (
  SELECT f.*,
    CASE WHEN dim_member_key IS NULL THEN 'null_member'
         WHEN dim_member_key = -1 THEN 'unknown_member'
         WHEN date IS NULL THEN 'null_date'
         WHEN dim_accountable_fqhc_key IS NULL THEN 'null_centre'
         WHEN dim_accountable_fqhc_key NOT IN (SELECT dim_fqhc_key FROM dim_fqhc) THEN 'unknown_centre'
         WHEN total_open_care_gaps IS NULL OR total_closed_care_gaps IS NULL THEN 'null_total'
         WHEN coalesce(total_open_care_gaps < 0, FALSE) OR coalesce(total_closed_care_gaps < 0, FALSE)
           OR coalesce(open_care_gaps_count < 0, FALSE) OR coalesce(closed_care_gaps_count < 0, FALSE)
           THEN 'negative_count' END AS reason
  FROM fact_care_gaps f
) WHERE reason IS NOT NULL
