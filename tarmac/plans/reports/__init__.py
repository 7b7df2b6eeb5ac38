"""The dashboard reports and their CSV export."""
