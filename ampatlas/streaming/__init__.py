"""Structured Streaming jobs for incoming register records."""
