"""Storage backends: versioned Parquet tables, bucketed catalog tables and relational databases."""
