"""Job discovery: finds every public ``job(spark, data_dir)`` function in ``plans`` and ``streaming``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name, in module order. ``read_*`` functions only read input and are excluded."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_candidate = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if is_candidate and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def accepts_target(job: Job) -> bool:
    """Return whether the job accepts a ``target`` warehouse to write its tables to."""
    return "target" in inspect.signature(job).parameters
