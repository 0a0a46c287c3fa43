SELECT model_name, training_timestamp, training_rows,
       lag(training_rows) OVER w AS previous_training_rows,
       CASE WHEN lag(training_rows) OVER w IS NOT NULL AND lag(training_rows) OVER w <> 0
            THEN training_rows / lag(training_rows) OVER w - 1 END AS change_ratio
FROM forecast_training
WINDOW w AS (PARTITION BY model_name ORDER BY training_timestamp, forecast_model_fqn)
