-- with: seasonal_trend_coefficients
, models AS (
  SELECT model_name FROM forecast_registry
  WHERE lower(trim(enabled)) = 'true' AND lower(trim(time_grain)) = 'monthly' AND input_ref = 'utilization_by_centre'
),
known AS (SELECT model_name, max(period) AS last_month FROM bound_series JOIN models USING (model_name) GROUP BY 1),
season_means AS (
  SELECT model_name, series, month(period) - 1 AS s, avg(12 * year(period) + month(period) - 1) AS mt, avg(value) AS my
  FROM scoped_series JOIN models USING (model_name)
  WHERE period IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3
),
months AS (SELECT model_name, unnest(range(month(last_month), 12)) AS s, year(last_month) AS y FROM known),
ahead AS (
  SELECT c.model_name, c.series, sum(CASE WHEN c.seasonal THEN x.my + c.b * (12 * m.y + m.s - x.mt)
                                          ELSE c.my1 + c.b * (12 * m.y + m.s - c.mt1) END) AS total
  FROM seasonal_trend_coefficients c JOIN months m USING (model_name)
  LEFT JOIN season_means x ON x.model_name = c.model_name AND x.series = c.series AND x.s = m.s
  GROUP BY 1, 2
),
sums AS (
  SELECT b.model_name, b.series, coalesce(sum(value) FILTER (WHERE year(period) = year(last_month)), 0) AS this_year,
         coalesce(sum(value) FILTER (WHERE year(period) = year(last_month) - 1), 0) AS last_year
  FROM bound_series b JOIN known USING (model_name) GROUP BY 1, 2
)
SELECT c.model_name, c.series, CAST(year(k.last_month) AS INTEGER) AS year, s.this_year AS actual_total,
       coalesce(a.total, 0) AS forecast_total, s.this_year + coalesce(a.total, 0) AS expected_total, s.last_year AS last_year_total
FROM seasonal_trend_coefficients c JOIN known k USING (model_name) JOIN sums s USING (model_name, series)
LEFT JOIN ahead a USING (model_name, series)
