"""Geospatial analysis of incident and station locations."""
