-- with: bound_series
SELECT model_name, series, period, value FROM bound_series
