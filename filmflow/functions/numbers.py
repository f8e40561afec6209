"""Rounding rules for reported means.

Three rules appear in the reports:

* exact mean, unrounded (``sum / count`` as a double);
* half-up rounding of the exact quotient to two decimals, as a SQL ``ROUND``
  over decimals gives;
* rounding of the double mean by its exact binary value with halves to even,
  as a general-purpose language's ``round(x, 2)`` gives.  ``58/16`` gives 3.62
  under this rule and 3.63 under half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    return total.cast("double") / count.cast("double")


def mean_half_up(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero, using integer arithmetic only."""
    scale = 10**digits
    magnitude = F.floor((F.abs(total) * (2 * scale) + count) / (count * 2))
    return F.signum(total) * magnitude.cast("double") / F.lit(float(scale))


def round_binary_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double by its exact binary value, exact halves to the even digit.

    ``format_number`` formats with ``java.text.DecimalFormat`` which rounds the
    exact binary expansion of the double with HALF_EVEN, matching the
    round-to-nearest behaviour of printing a double with a fixed precision.
    """
    pattern = "0." + "0" * digits
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")


def double_text(x: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (``4.0``)."""
    return x.cast("string")
