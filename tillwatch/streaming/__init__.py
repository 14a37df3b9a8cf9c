"""Structured Streaming jobs.

Each takes a streaming DataFrame and a ``Consumer``, processes all available input and returns its
output table. Restarting in the same directory resumes without data loss or duplicates.
"""
