"""Structured Streaming jobs that incrementally update warehouse tables as messages and files arrive.

These jobs accept arbitrarily late data, so results can't be finalized by a watermark. They are stored in
partitioned tables instead, and each micro-batch rewrites only the affected partitions.
"""
