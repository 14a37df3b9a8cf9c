"""Data I/O: input tables, sinks and synthetic data."""
