"""Fraud analytics for appliance repair claims on Apache Spark."""

__version__ = "0.1.0"
