"""Structured Streaming jobs for warehouse loading, entry routing and monitoring."""
