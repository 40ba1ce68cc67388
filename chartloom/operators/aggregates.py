"""Counts, rankings and mergeable statistics.

Rows with a null grouping key are excluded, since a missing key does not identify a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, present, total


def count_by_keys(
    df: DataFrame, keys: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Count the rows for each distinct key combination."""
    return df.filter(present(*keys)).groupBy(*keys).agg(F.count("*").alias(name))


def count_distinct_per_group(
    df: DataFrame, keys: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Return the exact number of distinct non-null values of ``value_column`` in each group."""
    return (
        df.filter(present(*keys))
        .groupBy(*keys)
        .agg(F.count_distinct(value_column).alias(name))
    )


def frequent_groups(
    df: DataFrame, keys: Sequence[str], min_rows: int, *agg_exprs: Column
) -> DataFrame:
    """Return ``n_rows`` and any extra aggregates for groups with at least ``min_rows`` rows."""
    groups = (
        df.filter(present(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
    )
    return groups.filter(F.col("n_rows") >= min_rows)


def most_frequent(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent key combinations, breaking ties by ascending key."""
    return count_by_keys(df, keys).orderBy(F.desc("n_rows"), *keys).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_no``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def median_count(counts: ColumnOrName) -> Column:
    """Return the exact median of row counts, averaging the two middle values when needed.

    Spark's median holds each distinct value in memory. That is safe here, because counts that sum
    to N have fewer than sqrt(2 N) distinct values. For measurements, see ``quantiles``.
    """
    return F.median(counts)


def partial_stats(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the count and sum of each group's non-null values. Both are 0 if there are none."""
    return (
        df.filter(present(*keys))
        .select(*keys, value.alias("_value"))
        .groupBy(*keys)
        .agg(F.count("_value").alias("n_numeric"), total("_value").alias("value_sum"))
    )


def with_mean(stats: DataFrame) -> DataFrame:
    """Add ``value_mean``, computed from the sum and count. It is null when the count is 0."""
    return stats.withColumn("value_mean", F.try_divide("value_sum", "n_numeric"))


def merge_stats(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial counts and sums, then compute the mean. Averaging the means would be wrong."""
    return with_mean(add_up(partials.select(*keys, "n_numeric", "value_sum"), keys))


def add_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)
