"""Predefined queries that run the jobs and operators on a folder of Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write data use a temporary warehouse
in the cluster's shared folder and return the data read back from it. Where a result can be expressed in plain
SQL, a constant next to the query holds the DuckDB reference SQL, and the tests compare the two results.
"""
