WITH done AS (
  SELECT forecast_run_id, max(rows_inserted) AS rows_inserted
  FROM forecast_run WHERE lower(status) = 'completed' GROUP BY 1
),
stored AS (
  SELECT forecast_run_id, count(*) AS stored_rows, count(DISTINCT forecast_id) AS distinct_rows
  FROM forecast_output GROUP BY 1
)
SELECT d.forecast_run_id, d.rows_inserted, coalesce(s.stored_rows, 0) AS stored_rows,
       coalesce(s.distinct_rows, 0) AS distinct_rows,
       CASE WHEN d.rows_inserted IS NOT NULL THEN d.rows_inserted = coalesce(s.distinct_rows, 0) END
         AS consistent
FROM done d LEFT JOIN stored s USING (forecast_run_id)
