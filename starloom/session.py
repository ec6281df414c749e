"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results; they reduce overhead and clean up checkpoints during long runs.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Master and sizing are left to the deployment."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starloom").config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int = 100_000
) -> int:
    """Estimate a partition count for data reread in a loop, where AQE can't coalesce small partitions."""
    return min(get_shuffle_partitions(spark), row_count // rows_per_task + 2)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run independent steps in a thread pool to improve core utilization.

    Results are returned in the order of ``steps``. All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
