-- with: bound_series
SELECT model_name, series, count(*) AS rows, min(period) AS first_period, max(period) AS last_period
FROM bound_series
GROUP BY 1, 2
HAVING series IS NULL OR count(*) < 12
