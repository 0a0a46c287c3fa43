SELECT model_name, input_ref, series_colname, timestamp_colname, target_colname,
       forecast_periods, time_grain,
       coalesce(lower(trim(enabled)) = 'true', FALSE) AS enabled
FROM forecast_registry
