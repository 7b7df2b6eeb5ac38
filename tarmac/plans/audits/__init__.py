"""Data quality audits: records dropped or corrected during cleaning, and drift between years."""
