"""Numeric helpers for feed values that may be null, non-finite or encoded as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def first_finite(*amounts: ColumnOrName) -> Column:
    """Return the first amount that is not null, NaN or infinite, or null if there is none."""
    finite = [F.when(F.abs(amount) < math.inf, as_column(amount)) for amount in amounts]
    # Adding zero normalizes -0.0 to 0.0, so equal amounts are also bitwise identical.
    return F.coalesce(*finite) + 0.0


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. Unlike a cast, this returns null for ``NaN``, ``1d`` and hex literals."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), first_finite(text.try_cast("double")))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def median_of(amounts: ColumnOrName) -> Column:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    sorted_amounts = F.sort_array(amounts)
    size = F.size(amounts)
    return (
        sorted_amounts[F.shiftright(size - 1, 1)]
        + sorted_amounts[F.shiftright(size, 1)]
    ) / 2


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum a column, returning zero instead of null when it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))
