"""Validation and full load of the star schema."""
