"""Combinators for lists of conditions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are no conditions."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_name(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the name of the first true condition. Null conditions are treated as false."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_names(cases: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in cases.items()])
    )


def step_function(position: Column, steps: Sequence[tuple[Any, Any]]) -> Column:
    """Return the value of the last of the sorted (start, value) steps with start <= `position`, or null if none.

    The CASE expressions are nested as a binary search to keep evaluation cheap with many steps.
    """
    if len(steps) <= 1:
        return (
            F.when(position >= steps[0][0], F.lit(steps[0][1]))
            if steps
            else F.lit(None)
        )
    middle = len(steps) // 2
    upper_half = F.when(
        position >= steps[middle][0], step_function(position, steps[middle:])
    )
    return upper_half.otherwise(step_function(position, steps[:middle]))
