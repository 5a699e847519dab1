"""Statistical models fitted to incident and census data."""
