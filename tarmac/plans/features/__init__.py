"""Model features, lookups, splits and samples."""
