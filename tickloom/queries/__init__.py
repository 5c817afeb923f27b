"""Predefined queries. Each is a function that takes a SparkSession and a folder of market tables.

A query that wraps a job runs it with a scratch output folder and returns the job's output.
Where a result can be expressed in SQL, the query has a reference DuckDB statement over the same
tables. The reference favors simplicity over scalability, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "inputs"
    )
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }
