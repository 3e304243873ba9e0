"""Catalog of built-in queries, keyed by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "watchfloor.plans.report",
    "watchfloor.plans.coverage",
    "watchfloor.plans.containers",
    "watchfloor.plans.alerts",
    "watchfloor.plans.blocklist",
    "watchfloor.plans.responses",
    "watchfloor.plans.outbox",
    "watchfloor.plans.estimates",
    "watchfloor.plans.models",
    "watchfloor.streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `queries` modules; each takes (spark, data_dir)."""
    modules = (import_module(f"{package}.queries") for package in QUERY_PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def takes(query: Callable[..., DataFrame], param_name: str) -> bool:
    """Return whether the query accepts a parameter, e.g. `day` or `out_dir` (for file output)."""
    return param_name in inspect.signature(query).parameters
