"""Telemetry, sales and review analytics for a food-truck fleet, on PySpark."""

__version__ = "0.1.0"
