-- with: scoped_series
, dated AS (
  SELECT model_name, series, period, value AS y, time_grain AS g,
         CAST(CASE time_grain
                WHEN 'daily' THEN date_diff('day', DATE '1970-01-01', period)
                WHEN 'weekly' THEN floor(date_diff('day', DATE '1970-01-05', period) / 7)
                WHEN 'monthly' THEN 12 * year(period) + month(period) - 1
                WHEN 'quarterly' THEN 4 * year(period) + quarter(period) - 1
                ELSE year(period) END AS BIGINT) AS t,
         CASE time_grain WHEN 'daily' THEN 7 WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12
                         WHEN 'quarterly' THEN 4 ELSE 1 END AS m_full
  FROM scoped_series
  WHERE period IS NOT NULL
),
usable AS (SELECT * FROM dated WHERE y IS NOT NULL AND NOT isnan(y)),
origins AS (
  SELECT model_name, series, period AS origin FROM (
    SELECT DISTINCT model_name, series, period FROM dated
  ) QUALIFY row_number() OVER (PARTITION BY model_name, series ORDER BY period DESC) BETWEEN 2 AND 7
),
pts AS (
  SELECT * FROM (
    SELECT u.*, o.origin FROM dated u JOIN origins o USING (model_name, series)
    WHERE u.period <= o.origin
    QUALIFY count(*) OVER (PARTITION BY u.model_name, u.series, o.origin) >= 12
  ) WHERE y IS NOT NULL AND NOT isnan(y)
),
seas AS (
  SELECT model_name, series, origin, t % m_full AS s, count(*) AS n_s, avg(t) AS mt, avg(y) AS my,
         var_pop(t) * count(*) AS sxx, covar_pop(t, y) * count(*) AS sxy, var_pop(y) * count(*) AS syy
  FROM pts GROUP BY 1, 2, 3, 4
),
ser AS (
  SELECT model_name, series, origin, any_value(g) AS g, any_value(m_full) AS m_full, count(*) AS n,
         avg(t) AS mt1, avg(y) AS my1, var_pop(t) * count(*) AS sxx1,
         covar_pop(t, y) * count(*) AS sxy1, var_pop(y) * count(*) AS syy1,
         max(t) AS last_t, max(period) AS last_period
  FROM pts GROUP BY 1, 2, 3
),
agg AS (
  SELECT model_name, series, origin, count(*) FILTER (WHERE n_s >= 2) AS ok,
         sum(sxx) AS sxxw, sum(sxy) AS sxyw, sum(syy) AS syyw
  FROM seas GROUP BY 1, 2, 3
),
par AS (
  SELECT r.*, (r.m_full > 1 AND a.ok = r.m_full) AS seasonal,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.sxxw ELSE r.sxx1 END AS sxx,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.sxyw ELSE r.sxy1 END AS sxy,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.syyw ELSE r.syy1 END AS syy,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN r.m_full ELSE 1 END AS m
  FROM ser r JOIN agg a USING (model_name, series, origin)
),
coef AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS b FROM par),
steps AS (SELECT c.*, unnest(range(1, 4)) AS h FROM coef c),
pred AS (
  SELECT p.*, p.last_t + p.h AS tt,
         CASE WHEN p.seasonal THEN s.mt ELSE p.mt1 END AS mts,
         CASE WHEN p.seasonal THEN s.my ELSE p.my1 END AS mys
  FROM steps p LEFT JOIN seas s ON p.seasonal AND s.model_name = p.model_name AND s.series = p.series
       AND s.origin = p.origin AND s.s = (p.last_t + p.h) % p.m_full
),
fc AS (
  SELECT model_name, series, origin, h,
         CAST(CASE g WHEN 'daily' THEN last_period + INTERVAL 1 DAY * h
                     WHEN 'weekly' THEN last_period + INTERVAL 7 DAY * h
                     WHEN 'monthly' THEN last_period + INTERVAL 1 MONTH * h
                     WHEN 'quarterly' THEN last_period + INTERVAL 3 MONTH * h
                     ELSE last_period + INTERVAL 12 MONTH * h END AS DATE) AS forecast_date,
         mys + b * (tt - mts) AS yhat
  FROM pred
),
actuals AS (
  SELECT model_name, series, period AS forecast_date, avg(y) AS actual FROM usable GROUP BY 1, 2, 3
)
SELECT f.model_name, f.series, f.origin, CAST(f.h AS INTEGER) AS horizon_periods, f.forecast_date,
       f.yhat, a.actual, abs(f.yhat - a.actual) AS abs_error
FROM fc f JOIN actuals a USING (model_name, series, forecast_date)
