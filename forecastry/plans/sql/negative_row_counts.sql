SELECT * FROM forecast_run WHERE rows_inserted < 0
