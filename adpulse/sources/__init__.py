"""Readers: stored tables, raw log text and the side dictionaries."""
