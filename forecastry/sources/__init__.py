"""Readers for the input tables, the registry seed and the forecast store."""
