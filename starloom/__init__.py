"""PySpark jobs that transform raw CRM and ERP extracts into a sales star schema and build reports on top of it."""

__version__ = "0.1.0"
