-- with: care_gaps_by_centre_month
SELECT gap_month, rank, fqhc, total_open_care_gaps FROM (
  SELECT gap_month, fqhc, total_open_care_gaps,
         CAST(row_number() OVER (PARTITION BY gap_month
                                 ORDER BY total_open_care_gaps DESC, fqhc ASC) AS INTEGER) AS rank
  FROM care_gaps_by_centre_month
  WHERE fqhc IS NOT NULL AND total_open_care_gaps IS NOT NULL
) WHERE rank <= 5
