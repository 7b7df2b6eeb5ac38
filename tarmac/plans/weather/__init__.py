"""Downloading weather data and joining it to flights."""
