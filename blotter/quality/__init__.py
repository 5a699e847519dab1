"""Data quality checks and repairs for the raw incident data."""
