-- with: seasonal_trend_coefficients
SELECT model_name, series, n AS n_points, first_period, last_period
FROM seasonal_trend_coefficients
