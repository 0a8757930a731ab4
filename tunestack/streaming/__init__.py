"""Structured Streaming loads over arriving log and CSV files."""
