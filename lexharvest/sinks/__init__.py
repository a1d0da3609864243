"""Data sinks: the two-table store, backed by Parquet or a database, and CSV reports."""
