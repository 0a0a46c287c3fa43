-- with: seasonal_trend_coefficients
, pts2 AS (
  SELECT model_name, series, value AS y,
         CAST(CASE time_grain
                WHEN 'daily' THEN date_diff('day', DATE '1970-01-01', period)
                WHEN 'weekly' THEN floor(date_diff('day', DATE '1970-01-05', period) / 7)
                WHEN 'monthly' THEN 12 * year(period) + month(period) - 1
                WHEN 'quarterly' THEN 4 * year(period) + quarter(period) - 1
                ELSE year(period) END AS BIGINT) AS t,
         CASE time_grain WHEN 'daily' THEN 7 WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12
                         WHEN 'quarterly' THEN 4 ELSE 1 END AS m_full
  FROM scoped_series
  WHERE period IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
season_means AS (
  SELECT model_name, series, t % m_full AS s, avg(t) AS mt, avg(y) AS my
  FROM pts2 GROUP BY 1, 2, 3
)
SELECT c.model_name, c.series, c.g AS time_grain, CAST(c.m AS INTEGER) AS m, c.n AS n_points,
       c.first_period, c.last_period, c.b AS slope, c.sigma AS residual_sd,
       CASE WHEN c.seasonal THEN (SELECT list(sm.my + c.b * (c.last_t - sm.mt) ORDER BY sm.s) FROM season_means sm
                                  WHERE sm.model_name = c.model_name AND sm.series = c.series)
            ELSE [c.my1 + c.b * (c.last_t - c.mt1)] END AS season_levels
FROM seasonal_trend_coefficients c
