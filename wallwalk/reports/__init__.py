"""Reports on runs, corridors, detectors and data quality. Each takes DataFrames and returns a DataFrame."""
