"""Exact decimal arithmetic using a fixed-point representation.

Measures are decimal values, and thresholds such as "above 5 mm" must not depend on floating-point
error or summation order. Each value is scaled to an integer multiple of 1e-10 before it is added.
Integer addition is exact, and a single final division yields the double nearest to the true
decimal result: 0.1 plus 0.2 is 0.3, and equal means compare equal as doubles.

The scaled integers are stored as doubles, which aggregate about three times as fast as ``DecimalType``
and do not overflow on outliers. Results are exact up to 900,000 with ten decimal places and up to
200 million with two; larger results keep the sixteen significant digits of a double. Sums across all
cities can exceed these limits, so ``grand_total`` and ``exact_mean_large`` use ``DecimalType`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

FIXED_POINT_SCALE = 1e10


def to_fixed_point(value: ColumnOrName) -> Column:
    return F.rint(as_column(value) * FIXED_POINT_SCALE)


def from_fixed_point(scaled_value: ColumnOrName) -> Column:
    # Adding 0.0 normalizes -0.0, since decimals have no signed zero.
    return as_column(scaled_value) / FIXED_POINT_SCALE + 0.0


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the exact sum as an aggregate or over a window, or null if there are no non-null values."""
    scaled_sum = F.sum(to_fixed_point(value))
    return from_fixed_point(scaled_sum if over is None else scaled_sum.over(over))


def exact_total(value: ColumnOrName) -> Column:
    """Like ``exact_sum``, but return 0 instead of null, as consumers expect for precipitation totals."""
    return F.coalesce(exact_sum(value), F.lit(0.0))


def exact_mean(value: ColumnOrName) -> Column:
    """Return the exact mean, or null if there are no non-null values."""
    return F.try_divide(
        F.sum(to_fixed_point(value)), F.count(value) * FIXED_POINT_SCALE
    )


def grand_total(value: ColumnOrName) -> Column:
    """Like ``exact_total``, but sum in ``DecimalType`` to support any number of rows."""
    total = (_fixed_point_decimal_sum(value) * F.expr("1e-10BD")).cast("double")
    return F.coalesce(total, F.sum(value), F.lit(0.0))


def exact_mean_large(value: ColumnOrName) -> Column:
    """Like ``exact_mean``, but sum in ``DecimalType`` to support any number of rows."""
    return F.coalesce(
        F.try_divide(
            _fixed_point_decimal_sum(value).cast("double"),
            F.count(value) * FIXED_POINT_SCALE,
        ),
        F.avg(value),
    )


def _fixed_point_decimal_sum(value: ColumnOrName) -> Column:
    """Return the fixed-point sum as a decimal, or null if any scaled value overflows a long."""
    scaled_value = to_fixed_point(value).try_cast("long")
    return F.when(
        F.count(scaled_value) == F.count(value),
        F.sum(scaled_value.cast("decimal(19, 0)")).try_cast("decimal(27, 0)"),
    )


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    return from_fixed_point(to_fixed_point(left) - to_fixed_point(right))


def exact_midpoint(left: ColumnOrName, right: ColumnOrName) -> Column:
    return from_fixed_point((to_fixed_point(left) + to_fixed_point(right)) / 2)


def round_to_fixed_precision(value: ColumnOrName) -> Column:
    """Round a non-terminating decimal, such as a mean of means, to ten decimal places.

    This discards the low-order bits, which depend on how the rows were partitioned. The added epsilon
    prevents those bits from deciding how an exact tie is rounded.
    """
    return from_fixed_point(to_fixed_point(as_column(value) + 1e-12))


def mean_of_means(value: ColumnOrName) -> Column:
    """Return the unweighted mean of values that are themselves means."""
    return round_to_fixed_precision(F.avg(value))
