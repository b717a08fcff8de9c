"""Shopper, promotion and basket analytics for loyalty-card data, on Apache Spark."""

__version__ = "0.1.0"
