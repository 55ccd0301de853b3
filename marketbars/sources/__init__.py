"""Readers and writers: input tables, the CSV drop, the Parquet lake, the warehouse."""
