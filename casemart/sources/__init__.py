"""Data sources and sinks: CSV landing folders, Parquet inputs and stored tables."""
