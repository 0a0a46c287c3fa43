SELECT DISTINCT * FROM forecast_output
