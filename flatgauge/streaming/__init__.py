"""Structured Streaming jobs.

Each `start_*` function returns the running query. Without an `interval`, the query processes all available files and
stops. When restarted with the same output directory, it resumes from its checkpoint.
"""
