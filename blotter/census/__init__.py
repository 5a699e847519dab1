"""Census block analytics: GeoJSON parsing, geometry, and joins to incident and income data."""
