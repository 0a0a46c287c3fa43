-- with: scoped_series
, present AS (
  SELECT DISTINCT model_name, series, period, time_grain FROM scoped_series WHERE period IS NOT NULL
),
span AS (
  SELECT model_name, series, any_value(time_grain) AS g, min(period) AS first, max(period) AS last
  FROM present GROUP BY 1, 2
),
grid AS (
  SELECT model_name, series, first, last,
         CAST(unnest(generate_series(first, last,
              CASE g WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
                     WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'quarterly' THEN INTERVAL 3 MONTH
                     ELSE INTERVAL 12 MONTH END)) AS DATE) AS period
  FROM span
)
SELECT g.model_name, g.series, g.period AS missing_period
FROM grid g
WHERE g.period > g.first AND g.period < g.last
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.model_name = g.model_name
                  AND p.series = g.series AND p.period = g.period)
