"""Registry of the built-in reports, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wakeline.canvas import queries as canvas_queries
from wakeline.canvas import steps as canvas_steps
from wakeline.flights import queries as flight_queries
from wakeline.flights import steps as flight_steps

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in a report module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_reports() -> dict[str, Report]:
    """Return all reports by name. Each takes a SparkSession and the directory of the input tables."""
    modules = (canvas_queries, canvas_steps, flight_queries, flight_steps)
    return {
        name: report
        for module in modules
        for name, report in discover_reports(module).items()
    }
