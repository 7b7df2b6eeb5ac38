"""Incremental table updates, in batch or streaming mode."""
