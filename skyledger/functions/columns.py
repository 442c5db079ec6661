"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches, and inlines them into
    every pushed-down filter. For JSON parsing, each copy is a full pass over the string.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def explode_if(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return a generator expression that emits ``value`` if it satisfies ``condition``, else drops the row.

    Selecting an expensive expression and then filtering on it would evaluate it twice.
    """
    return F.explode(F.filter(F.array(value), condition))


def coalesce_empty_array(array: ColumnOrName) -> Column:
    """Replace a null array with an empty one. Apply this to a parsed array before exploding it.

    When exploding a plain column, Spark infers a non-empty filter and pushes it below the parse,
    which is then re-evaluated for every reference. No filter is inferred for an expression.
    """
    return F.coalesce(array, F.array())


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds, preserving nulls."""
    value = as_column(value)
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
