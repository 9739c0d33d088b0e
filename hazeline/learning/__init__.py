"""Spark MLlib models for AQI forecasting, early warning and city segmentation."""
