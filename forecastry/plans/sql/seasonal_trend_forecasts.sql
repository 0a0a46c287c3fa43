-- with: seasonal_trend_coefficients
, seas_means AS (
  SELECT model_name, series,
         CAST(CASE time_grain
                WHEN 'daily' THEN date_diff('day', DATE '1970-01-01', period)
                WHEN 'weekly' THEN floor(date_diff('day', DATE '1970-01-05', period) / 7)
                WHEN 'monthly' THEN 12 * year(period) + month(period) - 1
                WHEN 'quarterly' THEN 4 * year(period) + quarter(period) - 1
                ELSE year(period) END AS BIGINT) AS t, value AS y, time_grain
  FROM scoped_series
  WHERE period IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
season_stats AS (
  SELECT model_name, series,
         t % (CASE time_grain WHEN 'daily' THEN 7 WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12
                              WHEN 'quarterly' THEN 4 ELSE 1 END) AS s,
         count(*) AS n_s, avg(t) AS mt, avg(y) AS my
  FROM seas_means GROUP BY 1, 2, 3
),
horizons AS (
  SELECT model_name, forecast_periods FROM forecast_registry WHERE lower(trim(enabled)) = 'true'
),
steps AS (
  SELECT c.*, unnest(range(1, h.forecast_periods + 1)) AS h
  FROM seasonal_trend_coefficients c JOIN horizons h USING (model_name)
),
pred AS (
  SELECT p.*, p.last_t + p.h AS tt,
         CASE WHEN p.seasonal THEN ss.mt ELSE p.mt1 END AS mts,
         CASE WHEN p.seasonal THEN ss.my ELSE p.my1 END AS mys,
         CASE WHEN p.seasonal THEN ss.n_s ELSE p.n END AS ns
  FROM steps p
  LEFT JOIN season_stats ss ON p.seasonal AND ss.model_name = p.model_name
       AND ss.series = p.series AND ss.s = (p.last_t + p.h) % p.m_full
),
fc AS (
  SELECT model_name, series, g, last_period, h,
         mys + b * (tt - mts) AS yhat,
         1.959963984540054 * sigma * sqrt(1 + 1.0 / ns + (tt - mts) * (tt - mts) / sxx) AS half
  FROM pred
)
SELECT model_name, series,
       CAST(CASE g WHEN 'daily' THEN last_period + INTERVAL 1 DAY * h
                   WHEN 'weekly' THEN last_period + INTERVAL 7 DAY * h
                   WHEN 'monthly' THEN last_period + INTERVAL 1 MONTH * h
                   WHEN 'quarterly' THEN last_period + INTERVAL 3 MONTH * h
                   ELSE last_period + INTERVAL 12 MONTH * h END AS DATE) AS forecast_date,
       CAST(h AS INTEGER) AS horizon_periods, yhat,
       yhat - half AS yhat_lower, yhat + half AS yhat_upper
FROM fc
