"""Exact ranks and quantiles without shuffling a whole group to one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here values are
counted first, then ranked within narrow log-scale bands, so only band totals are combined per
group. A band holds under a million distinct numbers of ten significant digits. For *dense* values,
which differ at higher precision, each band is split into sub-bands of up to about a million
floating-point numbers. This costs two additional shuffles of the distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import column
from chartloom.operators.lookup import split_hot_keys
from chartloom.session import is_enabled

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
MEDIAN = {"median_value": 0.5}

# Session config key that forces all values to be treated as dense.
DENSE_VALUES = "spark.chartloom.denseValues"

# Values within a band differ by less than one part in this many.
_BANDS_PER_LOG_UNIT = 16_384
# A power of two, so that no sub-band crosses a band boundary.
_SUB_BANDS_PER_BAND = 2**19
# Makes the logarithm of the smallest double positive.
_LOG_SHIFT = 746


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values as ``value`` and their frequencies as ``weight``.

    The values must be finite and not null.
    """
    return df.groupBy(*keys, column(value_col).cast("double").alias("value")).agg(
        F.count("*").alias("weight")
    )


def _band(value: Column, bands_per_log_unit: int) -> Column:
    """Map a value to an order-preserving, log-scale band index."""
    magnitude = F.floor((F.log(F.abs(value)) + _LOG_SHIFT) * bands_per_log_unit)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _rank_with_offsets(
    df: DataFrame, offsets: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Rank rows per partition, seeded by an offset row with the weight of all lower partitions."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(F.asc_nulls_first(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = df.unionByName(offsets, allowMissingColumns=True).withColumns(
        {
            "n_below": F.sum("weight").over(running_window) - F.col("weight"),
            "n_group": F.max("n_group").over(running_window),
            "group_mean": F.max("group_mean").over(running_window),
        }
    )
    return ranked.filter(F.col(order_by).isNotNull())


def _rank_in_sub_bands(
    df: DataFrame, offsets: DataFrame, band_keys: Sequence[str]
) -> DataFrame:
    """Rank by value with ``_rank_with_offsets`` per sub-band, for bands too large for one task."""
    sub_band_keys = [*band_keys, "_sliver"]
    sub_banded = df.withColumn(
        "_sliver", _band(F.col("value"), _BANDS_PER_LOG_UNIT * _SUB_BANDS_PER_BAND)
    )
    totals = sub_banded.groupBy(*sub_band_keys).agg(F.sum("weight").alias("weight"))
    sub_band_offsets = _rank_with_offsets(totals, offsets, band_keys, "_sliver").select(
        *sub_band_keys, F.col("n_below").alias("weight"), "n_group", "group_mean"
    )
    return _rank_with_offsets(
        sub_banded, sub_band_offsets, sub_band_keys, "value"
    ).drop("_sliver")


def rank_values(
    counts: DataFrame, keys: Sequence[str], dense: bool = False
) -> DataFrame:
    """Add the total weight of smaller values, the group size and the group mean to value counts.

    The new columns are ``n_below``, ``n_group`` and ``group_mean``. ``dense`` affects only how
    the work is partitioned.
    """
    value = F.col("value")
    weight = F.col("weight")
    band_keys = [*keys, "_band"]
    banded = counts.withColumn("_band", _band(value, _BANDS_PER_LOG_UNIT))
    band_totals = banded.groupBy(*band_keys).agg(
        F.sum(weight).alias("n_band"), F.sum(value * weight).alias("band_sum")
    )

    running_window = Window.partitionBy(*keys or [F.lit(0)]).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = band_totals.select(
        *band_keys,
        (F.sum("n_band").over(running_window) - F.col("n_band")).alias("weight"),
        F.sum("n_band").over(group_window).alias("n_group"),
        (
            F.sum("band_sum").over(group_window) / F.sum("n_band").over(group_window)
        ).alias("group_mean"),
    )
    if dense or is_enabled(counts.sparkSession, DENSE_VALUES):
        return _rank_in_sub_bands(banded, offsets, band_keys).drop("_band")
    return _rank_with_offsets(banded, offsets, band_keys, "value").drop("_band")


def _quantile(p: float) -> Column:
    position = (F.col("n_group") - 1) * p

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= index, F.col("value")))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def describe_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles from value counts.

    Quantile ``p`` interpolates linearly at zero-based position ``p * (n - 1)``.
    """
    n = F.sum("weight")
    deviation = F.col("value") - F.col("group_mean")
    variance = F.try_divide(F.sum(deviation * deviation * F.col("weight")), n - 1)
    is_constant = (n > 1) & (F.min("value") == F.max("value"))
    return (
        rank_values(counts, keys)
        .groupBy(*keys)
        .agg(
            n.alias("n_numeric"),
            F.max("group_mean").alias("value_mean"),
            F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("value_stddev"),
            F.min("value").alias("min_value"),
            *(_quantile(p).alias(name) for name, p in quantiles.items()),
            F.max("value").alias("max_value"),
        )
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the ``describe_counts`` statistics for each group from raw rows."""
    return describe_counts(value_counts(df, keys, value_col), keys, quantiles)


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median_value``, optimized for many mostly small groups.

    Small groups need a single shuffle. Only hot keys use the banded ranking in ``describe``.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    medians = regular_df.groupBy(*keys).agg(F.median(value_col).alias("median_value"))
    if hot_df is None:
        return medians
    return medians.unionByName(
        describe(hot_df, keys, value_col, MEDIAN).select(*medians.columns)
    )
