"""Query registry. Each query takes a SparkSession and a folder of exported tables and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = [
    "alignment",
    "ownership",
    "owner_queue",
    "delisting",
    "renumbering",
    "migration",
    "hierarchy",
    "forecast",
    "lineup",
    "titles",
    "extensions",
]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"turfworks.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
