"""Readers and writers for input tables, CSV, the weather archive, the warehouse and external databases."""
