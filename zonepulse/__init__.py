"""Hourly per-zone demand forecasting on Apache Spark: time series, features, models and real-time serving."""

__version__ = "0.1.0"
