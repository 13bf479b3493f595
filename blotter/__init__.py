"""Spark jobs for police incident records, case updates and related census data."""

__version__ = "0.1.0"
