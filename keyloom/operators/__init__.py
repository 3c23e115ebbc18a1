"""Schema-agnostic table operations, implemented as plain functions that take and return DataFrames."""
