"""Numeric parsing, formatting and range checks for columns that mix measurements with text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column, matches_fully

# Possessive quantifiers keep matching linear in the length of the text.
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# 17 significant digits round-trip any double, and the log10 estimate may be off by one.
_MAX_EXTRA_DECIMALS = 18


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a double is neither infinite nor NaN; null for null input."""
    return F.abs(column(number)) < math.inf


def is_number(text: ColumnOrName) -> Column:
    """Return whether a string is a finite decimal number; null for null input.

    Surrounding spaces are ignored. A plain cast is too lenient: it parses ``1d`` as 1 and accepts
    ``NaN`` and ``1e999``, which would corrupt averages.
    """
    finite = is_finite(column(text).try_cast("double"))
    return matches_fully(text, f" *+{NUMBER_PATTERN} *+") & finite


def is_non_numeric(text: ColumnOrName) -> Column:
    """Return whether a value is non-null and not a number. The result is never null."""
    return column(text).isNotNull() & ~is_number(text)


def to_number(text: ColumnOrName) -> Column:
    """Parse a string as a double. Invalid input returns null and never raises."""
    return F.when(is_number(text), column(text).try_cast("double"))


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double with the fewest decimals (at least one) that round-trip; null if not finite.

    A cast would use scientific notation for small and large values, and sometimes an extra digit.
    """
    number = column(number)

    def try_precision(acc: Column, n_decimals: Column) -> Column:
        formatted = F.printf(F.format_string("%%.%df", n_decimals), number)
        return F.coalesce(acc, F.when(formatted.cast("double") == number, formatted))

    min_decimals = F.greatest(-F.floor(F.log10(F.abs(number))) - 1, F.lit(1))
    precisions = F.sequence(min_decimals, min_decimals + _MAX_EXTRA_DECIMALS)
    return F.when(
        is_finite(number),
        F.aggregate(precisions, F.lit(None).cast("string"), try_precision),
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Compute a percentage, optionally rounded half to even; null if the denominator is 0."""
    percentage = F.try_divide(column(numerator) * 100.0, column(denominator))
    return percentage if digits is None else F.bround(percentage, digits)


def is_out_of_range(value: ColumnOrName, limits: tuple[float, float]) -> Column:
    """Return whether the value is outside the inclusive limits; false for null input."""
    return F.coalesce(~column(value).between(*limits), F.lit(False))


def classify_limit_breach(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Return ``low`` or ``high`` if the value breaches that limit, otherwise null.

    A null or NaN limit is treated as unbounded.
    """
    value = column(value)
    low = column(low)
    high = column(high)
    return F.when(~F.isnan(low) & (value < low), "low").when(
        ~F.isnan(high) & (value > high), "high"
    )
