-- with: scoped_series
, pts AS (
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
  WHERE period IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
seas AS (
  SELECT model_name, series, t % m_full AS s, count(*) AS n_s, avg(t) AS mt, avg(y) AS my
  FROM pts GROUP BY model_name, series, t % m_full
),
within AS (
  SELECT model_name, series, t % m_full AS s,
         var_pop(t) * count(*) AS sxx, covar_pop(t, y) * count(*) AS sxy,
         var_pop(y) * count(*) AS syy
  FROM pts GROUP BY model_name, series, t % m_full
),
ser AS (
  SELECT model_name, series, any_value(g) AS g, any_value(m_full) AS m_full, count(*) AS n,
         avg(t) AS mt1, avg(y) AS my1, var_pop(t) * count(*) AS sxx1,
         covar_pop(t, y) * count(*) AS sxy1, var_pop(y) * count(*) AS syy1,
         max(t) AS last_t, min(period) AS first_period, max(period) AS last_period
  FROM pts GROUP BY model_name, series
),
agg AS (
  SELECT s.model_name, s.series, count(*) FILTER (WHERE s.n_s >= 2) AS ok,
         sum(w.sxx) AS sxxw, sum(w.sxy) AS sxyw, sum(w.syy) AS syyw
  FROM seas s JOIN within w USING (model_name, series, s)
  GROUP BY s.model_name, s.series
),
par AS (
  SELECT r.*, (r.m_full > 1 AND a.ok = r.m_full) AS seasonal,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN r.m_full ELSE 1 END AS m,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.sxxw ELSE r.sxx1 END AS sxx,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.sxyw ELSE r.sxy1 END AS sxy,
         CASE WHEN r.m_full > 1 AND a.ok = r.m_full THEN a.syyw ELSE r.syy1 END AS syy
  FROM ser r JOIN agg a USING (model_name, series)
),
coef AS (
  SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS b FROM par
)
SELECT *, CASE WHEN n - m - 1 > 0 AND sxx > 0
               THEN sqrt(greatest(syy - b * sxy, 0.0) / (n - m - 1)) END AS sigma
FROM coef
