-- with: matched_forecast_actuals
SELECT model_name, horizon_periods, count(*) AS n,
       count(*) FILTER (WHERE yhat_lower <= actual AND actual <= yhat_upper) AS inside,
       count(*) FILTER (WHERE yhat_lower <= actual AND actual <= yhat_upper) / count(*) AS coverage,
       avg(yhat_upper - yhat_lower) AS mean_width
FROM matched_forecast_actuals
WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
GROUP BY 1, 2
