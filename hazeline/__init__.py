"""Hazeline: air-quality, weather and alert analytics for any number of cities, on Spark."""

__version__ = "0.1.0"
