"""Structured Streaming jobs that keep counts and tables up to date as rows arrive."""
