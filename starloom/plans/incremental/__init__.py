"""Merge feeds into stored tables incrementally instead of reloading them, and track changes over time.

Each named job initializes its tables from the extract only if they are missing from the warehouse; later runs
just merge the feed. Every merge is published atomically, so an interrupted merge changes nothing and is safe to retry.
"""
