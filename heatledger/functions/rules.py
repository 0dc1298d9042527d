"""Validation rules. A rule set maps rule names to failure conditions, in order of precedence.

A condition that evaluates to null does not count as a failure.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = dict[str, Column]


def first_failed_rule(rules: Rules, default: str | None = None) -> Column:
    """Return the name of the first failed rule, or ``default`` if none fails."""
    return F.coalesce(
        *(F.when(failed, name) for name, failed in rules.items()), F.lit(default)
    )


def all_failed_rules(rules: Rules) -> Column:
    """Return an array with the names of all failed rules."""
    names = (F.when(failed, name).otherwise("") for name, failed in rules.items())
    return F.array_remove(F.array(*names), "")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)
