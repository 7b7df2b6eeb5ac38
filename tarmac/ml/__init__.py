"""Training, scoring, explaining and evaluating the delay models."""
