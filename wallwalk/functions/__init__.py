"""Column expressions composed of built-in Spark functions. They work on both batch and streaming DataFrames."""
