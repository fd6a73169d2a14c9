"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import (
    checks,
    cleaning,
    dashboards,
    estimates,
    files,
    finance,
    loads,
    market,
    publishing,
    refreshes,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    cleaning,
    checks,
    loads,
    refreshes,
    streams,
    market,
    finance,
    dashboards,
    estimates,
    publishing,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
