"""Spark analytics for cumulative counts reported by location and day."""

__version__ = "0.1.0"
