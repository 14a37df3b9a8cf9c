"""Fraud features and stream monitoring for card payments, on Apache Spark."""

__version__ = "0.1.0"
