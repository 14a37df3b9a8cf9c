"""Batch jobs for features, data quality, deliveries, and risk and stream health reports."""
