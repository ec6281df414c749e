"""Readers for extracts and feeds: Parquet tables, folders of CSV files, and CSV files stored in a table."""
