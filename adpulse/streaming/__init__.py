"""Structured Streaming versions of the report and profile jobs."""
