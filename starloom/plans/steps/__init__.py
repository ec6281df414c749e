"""Standalone jobs for individual steps of the star schema build."""
