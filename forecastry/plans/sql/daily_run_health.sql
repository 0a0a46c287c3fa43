SELECT CAST(run_timestamp AS DATE) AS run_date, model_name,
       count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'completed') AS successful_runs,
       count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       avg(rows_inserted) AS avg_rows_per_run, max(rows_inserted) AS max_rows,
       min(rows_inserted) AS min_rows
FROM forecast_run
GROUP BY 1, 2
ORDER BY run_date DESC NULLS FIRST, model_name ASC NULLS LAST
