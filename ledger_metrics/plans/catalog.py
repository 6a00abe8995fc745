"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "upkeep",
    "forks",
    "timing",
    "cross_chain",
    "offline",
    "stakes",
    "bundles",
    "streams",
)


def queries_for_area(area: str) -> dict[str, Query]:
    module = import_module(f"ledger_metrics.plans.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in queries_for_area(area).items()
    }
