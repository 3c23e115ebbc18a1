"""Build large keyed tables from text files and keep them up to date with PySpark."""

__version__ = "0.1.0"
