"""Data quality checks, cleaning and merges for the incident tables."""
