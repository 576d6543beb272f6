"""Registry of built-in queries: the public functions of each area's `queries` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "dashboard",
    "reports",
    "accounts",
    "roster",
    "feeds",
    "payments",
    "network",
    "quality",
    "streaming",
    "models",
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries by name. Each takes a session and the table location."""
    modules = (importlib.import_module(f"tallyhouse.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
