"""Model training, comparison and persistence."""
