"""Structured Streaming jobs over the live logs, with support for replaying historical data."""
