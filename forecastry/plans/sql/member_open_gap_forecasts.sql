-- with: member_open_gap_series
, scoped AS (
  SELECT series, month AS period, CAST(open_gaps AS DOUBLE) AS y FROM member_open_gap_series
),
pts AS (
  SELECT series, period, y, CAST(12 * year(period) + month(period) - 1 AS BIGINT) AS t
  FROM scoped WHERE period IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)
),
seas AS (
  SELECT series, t % 12 AS s, count(*) AS n_s, avg(t) AS mt, avg(y) AS my,
         var_pop(t) * count(*) AS sxx, covar_pop(t, y) * count(*) AS sxy, var_pop(y) * count(*) AS syy
  FROM pts GROUP BY 1, 2
),
ser AS (
  SELECT series, count(*) AS n, avg(t) AS mt1, avg(y) AS my1, var_pop(t) * count(*) AS sxx1,
         covar_pop(t, y) * count(*) AS sxy1, var_pop(y) * count(*) AS syy1,
         any_value(last_month) AS last_period,
         any_value(12 * year(last_month) + month(last_month) - 1) AS last_t
  FROM pts JOIN (SELECT series, max(period) AS last_month FROM scoped GROUP BY 1) USING (series) GROUP BY 1
),
agg AS (
  SELECT series, count(*) FILTER (WHERE n_s >= 2) = 12 AS seasonal,
         sum(sxx) AS sxxw, sum(sxy) AS sxyw, sum(syy) AS syyw
  FROM seas GROUP BY 1
),
par AS (
  SELECT r.*, a.seasonal, CASE WHEN a.seasonal THEN 12 ELSE 1 END AS m,
         CASE WHEN a.seasonal THEN a.sxxw ELSE r.sxx1 END AS sxx,
         CASE WHEN a.seasonal THEN a.sxyw ELSE r.sxy1 END AS sxy,
         CASE WHEN a.seasonal THEN a.syyw ELSE r.syy1 END AS syy
  FROM ser r JOIN agg a USING (series)
),
coef AS (SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS b FROM par),
coef2 AS (
  SELECT *, CASE WHEN n - m - 1 > 0 AND sxx > 0
                 THEN sqrt(greatest(syy - b * sxy, 0.0) / (n - m - 1)) END AS sigma
  FROM coef
),
steps AS (SELECT c.*, unnest(range(1, 13)) AS h FROM coef2 c),
pred AS (
  SELECT p.*, p.last_t + p.h AS tt,
         CASE WHEN p.seasonal THEN s.mt ELSE p.mt1 END AS mts,
         CASE WHEN p.seasonal THEN s.my ELSE p.my1 END AS mys,
         CASE WHEN p.seasonal THEN s.n_s ELSE p.n END AS ns
  FROM steps p LEFT JOIN seas s ON p.seasonal AND s.series = p.series AND s.s = (p.last_t + p.h) % 12
),
fc AS (
  SELECT series, h, CAST(last_period + INTERVAL 1 MONTH * h AS DATE) AS period,
         mys + b * (tt - mts) AS yhat,
         1.959963984540054 * sigma * sqrt(1 + 1.0 / ns + (tt - mts) * (tt - mts) / sxx) AS half
  FROM pred
)
SELECT series, period AS forecast_date, CAST(h AS INTEGER) AS horizon_periods, yhat,
       yhat - half AS yhat_lower, yhat + half AS yhat_upper
FROM fc
