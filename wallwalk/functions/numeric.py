"""Numeric expressions with explicit null, NaN and rounding semantics."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(*values: Column | str) -> Column:
    """Check that none of the values is null or NaN. The result is never null."""
    return reduce(
        operator.and_, (F.isnotnull(value) & ~F.isnan(value) for value in values)
    )


def finite(*values: Column | str) -> Column:
    """Check that none of the values is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return reduce(
        operator.and_,
        (F.isnotnull(value) & (F.abs(value) < math.inf) for value in values),
    )


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(
        value.isNotNull(),
        F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high))),
    )


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back. For example, 1/8 becomes 0.12."""
    return F.rint(value * 10**decimals) / 10**decimals


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact even where a double would lose precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
