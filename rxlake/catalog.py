"""Query registry: the public functions of the ``queries`` modules, each taking (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "streaming",
    "events",
    "warehouse",
    "plans",
    "intake",
    "reports",
    "monitoring",
    "analytics",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in pipeline order."""
    modules = [import_module(f"rxlake.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_optional_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters other than the Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]
