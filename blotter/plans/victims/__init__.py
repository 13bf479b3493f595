"""Analyses of victim demographics."""
