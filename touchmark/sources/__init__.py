"""Readers and writers for Parquet directories, CSV files, databases and the catalog."""
