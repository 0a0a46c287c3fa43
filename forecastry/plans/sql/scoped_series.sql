-- with: bound_series
SELECT model_name, series, period, value, time_grain
FROM bound_series
WHERE series IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY model_name, series) >= 12
