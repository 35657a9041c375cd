"""Readers and writers for Parquet, CSV, text files, databases and versioned tables."""
