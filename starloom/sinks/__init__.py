"""Sinks that write results to a folder of Parquet tables, the Spark catalog, or a relational database."""
