"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lullwatch.plans import (
    alerts,
    delivery,
    detectors,
    errors,
    incidents,
    lateness,
    models,
    monitor,
    outages,
    rhythm,
    silences,
    streams,
    tables,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOBS = (detectors, monitor, streams, topics, tables, delivery, incidents)
_REPORTS = (silences, outages, rhythm, lateness, alerts, errors, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (*_JOBS, *_REPORTS)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
