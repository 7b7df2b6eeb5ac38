"""DataFrame transformations for flights, airports, weather, features and reports."""
