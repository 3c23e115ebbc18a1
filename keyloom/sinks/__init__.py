"""Sinks that export tables as text files for downstream systems."""
