SELECT model_name, input_ref, series_colname, timestamp_colname, target_colname,
       forecast_periods, time_grain, TRUE AS enabled
FROM forecast_registry
WHERE lower(trim(enabled)) = 'true'
ORDER BY model_name
