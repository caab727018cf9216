"""Catalogue of built-in queries, discovered from the public functions of `MODULES`."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "blocktally.plans.reports.queries",
    "blocktally.plans.reports.steps",
    "blocktally.plans.registry.queries",
    "blocktally.plans.audits.queries",
    "blocktally.plans.trends.queries",
    "blocktally.plans.profits.queries",
    "blocktally.plans.estimates.queries",
    "blocktally.plans.models.queries",
    "blocktally.jobs.queries",
    "blocktally.streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the `(spark, data_dir)` query functions available to the CLI, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }
