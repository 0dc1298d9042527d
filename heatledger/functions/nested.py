"""Helpers for expressions inside arrays and structs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it; array lambdas share nothing.

    The value is the start of a fold over no items, and the body is that fold's last step.
    """
    return F.aggregate(F.array(), value, lambda same, _: same, body)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """The columns under their names, for ``F.struct``, ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
