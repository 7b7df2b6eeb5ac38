"""Batch scoring and explainability for saved models."""
