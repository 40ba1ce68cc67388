"""Exact distances between two distributions, computed per group.

Both functions take one row per group and distinct value, with that value's count on each side.
They return one row per group, with a ``distance`` in [0, 1] that is null if either side is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.lookup import lookup
from chartloom.operators.numbering import with_running_sums


def _with_totals(
    df: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    totals = F.sum(left).alias("_all_left"), F.sum(right).alias("_all_right")
    return lookup(df, df.groupBy(*keys).agg(*totals), keys, "inner")


def _abs_proportion_diff(left: str, right: str) -> Column:
    return F.abs(F.try_divide(left, "_all_left") - F.try_divide(right, "_all_right"))


def ks_distance(
    counts: DataFrame, keys: Sequence[str], value_col: str, left: str, right: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance: the largest gap between the two empirical CDFs."""
    with_totals = _with_totals(counts, keys, left, right)
    cumulative = with_running_sums(
        with_totals, keys, [value_col], {"_to_left": left, "_to_right": right}
    )
    return cumulative.groupBy(*keys).agg(
        F.max(_abs_proportion_diff("_to_left", "_to_right")).alias("distance")
    )


def total_variation_distance(
    counts: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Compute the total variation distance: half the sum of absolute differences in proportion."""
    distance = F.sum(_abs_proportion_diff(left, right)) / 2
    # Accumulated floating-point error can push the result slightly above 1.
    clamped = F.when(distance > 1, 1.0).otherwise(distance)
    return (
        _with_totals(counts, keys, left, right)
        .groupBy(*keys)
        .agg(clamped.alias("distance"))
    )
