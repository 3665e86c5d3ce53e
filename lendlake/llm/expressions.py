"""Helpers for handling column names and building complex column expressions over arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once.

    The optimiser may inline a projected column at every use, so inside a lambda it would be re-evaluated
    for each array element. Lambda variables are never inlined.
    """
    return F.transform(F.array(expr), lambda bound: func(bound))[0]


def with_bound_columns(df: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated once per row, using a generator because the optimiser won't inline its output."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in values.items()]))
        ),
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, or 0 if both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))
