"""Analyses beyond the dashboards: trends, distributions and the route network."""
