"""Spark jobs, grouped by subject area.

Each module contains DataFrame transformations and named jobs with the signature ``job(spark, data_dir)`` that run
them on a directory of source tables. Jobs that write tables also take ``target``, the warehouse directory, which
defaults to a new one. A ``.sql`` file next to a module defines a job's expected result as a DuckDB query.
"""
