"""Datetime, geospatial and numeric column expressions."""
