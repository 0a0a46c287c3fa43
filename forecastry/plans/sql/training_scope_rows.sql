-- with: scoped_series
SELECT model_name, series, period, value FROM scoped_series
