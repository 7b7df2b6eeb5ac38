"""Structured Streaming queries and incremental batch jobs that keep stored tables up to date."""
