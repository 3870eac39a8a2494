"""Built-in jobs.

Each job takes a Spark session and a data directory and returns its result as a DataFrame. Jobs that also write
tables take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job under its own name, and return it unchanged."""
    JOBS[function.__name__] = function
    return function
