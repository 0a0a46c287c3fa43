-- with: matched_forecast_actuals
SELECT model_name, horizon_periods, count(*) AS n, avg(yhat - actual) AS mean_error,
       avg(abs(yhat - actual)) AS mae, sqrt(avg((yhat - actual) * (yhat - actual))) AS rmse,
       avg(CASE WHEN actual <> 0 THEN abs(yhat - actual) / abs(actual) END) AS mape
FROM matched_forecast_actuals
GROUP BY 1, 2
