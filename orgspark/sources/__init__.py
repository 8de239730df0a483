"""Readers of the source extracts: Parquet folders, delimited text and JDBC databases."""
