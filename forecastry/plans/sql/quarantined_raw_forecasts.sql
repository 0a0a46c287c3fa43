WITH x AS (
  SELECT r.*, trim(series, '"') AS label,
         count(*) OVER (PARTITION BY request_id, model_name, trim(series, '"'), ts) AS dups
  FROM raw_forecast r
),
y AS (
  SELECT *,
    CASE WHEN series IS NULL OR regexp_replace(series, '^[\s"]+|[\s"]+$', '', 'g') = '' THEN 'null_series'
         WHEN forecast IS NULL OR lower(CAST(forecast AS VARCHAR)) IN ('nan', '-nan') THEN 'nan_forecast'
         WHEN (lower_bound IS NULL) <> (upper_bound IS NULL) THEN 'bound_half_null'
         WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
              AND (lower_bound > forecast OR forecast > upper_bound) THEN 'inverted_bounds'
         WHEN dups > 1 THEN 'duplicate_period' END AS reason
  FROM x
)
SELECT request_id, model_name, series, ts, reason FROM y WHERE reason IS NOT NULL
