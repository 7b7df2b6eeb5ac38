"""Flight and airport ingestion: source files, cleaning and the warehouse load."""
