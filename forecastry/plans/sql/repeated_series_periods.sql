-- with: bound_series
SELECT model_name, series, period, count(*) AS occurrences, count(DISTINCT value) AS distinct_values
FROM bound_series
WHERE series IS NOT NULL AND period IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
