"""Structured Streaming jobs that keep cleaned tables, purchases and recommendations current."""
