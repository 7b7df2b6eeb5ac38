"""Evaluation of deployed models from their logged scores."""
