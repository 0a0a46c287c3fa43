SELECT model_name, trim(regexp_extract(error_message, '^([^\r\n]*)', 1)) AS error_head,
       count(*) AS failures, min(run_timestamp) AS first_at, max(run_timestamp) AS last_at
FROM forecast_run
WHERE lower(status) = 'failed'
GROUP BY 1, 2
