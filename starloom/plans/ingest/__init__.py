"""Ingestion of the CSV files delivered by branch offices."""
