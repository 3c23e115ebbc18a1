"""Data sources: delimited and fixed-width text (in files or archived in tables) and data generators."""
