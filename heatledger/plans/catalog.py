"""Catalog of named queries, discovered by introspection."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("files", "staged", "loads", "store", "fleet", "cycles", "models", "streams")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = (import_module(f"heatledger.plans.{area}.queries") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
