"""Registry-driven multi-series forecasting on Spark.

A registry table names the metrics to forecast.  Fact tables are rolled up
into long series tables, a seasonal-trend least-squares model is fitted per
series with grouped DataFrame aggregations, and forecasts with prediction
intervals are appended to a history store.  Reports put the current forecast
next to the actuals, summarise run health and check data quality.
"""

__version__ = "0.1.0"
