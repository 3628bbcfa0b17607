"""Registry of queries that can be run by name: the public functions of the ``queries`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "plans.queries",
    "sources.queries",
    "ingest.queries",
    "ingest.step_queries",
    "models.queries",
    "quality.queries",
    "analytics.queries",
    "board.queries",
    "learning.queries",
    "streaming.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name. Each takes a SparkSession and the input table directory."""
    modules = [import_module(f"plymill.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
