"""Outlier limits estimated from the data by iterative sigma clipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.lookup import lookup, measure_bytes
from chartloom.operators.quantiles import MEDIAN, describe_counts, value_counts
from chartloom.workspace import materialize

MAX_VALUES_PER_TASK = 50_000


def _inlier_moments() -> list[Column]:
    """Return the aggregates that compute a group's next state from its inlier value counts."""
    value, weight = F.col("value"), F.col("weight")
    # Center on the median to avoid losing precision when values are large and variance is small.
    offset = value - F.col("median_value")
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    median = F.max("median_value")
    sum_of_squares = F.sum(weight * offset * offset) - offset_sum * offset_sum / n
    return [
        F.max("n_numeric").alias("n_numeric"),
        n.alias("n_kept"),
        median.alias("median_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (median + offset_sum / n).alias("value_mean"),
        F.sqrt(F.try_divide(F.greatest(sum_of_squares, F.lit(0.0)), n - 1)).alias(
            "value_stddev"
        ),
    ]


def _make_state_joiner(
    counts: DataFrame, keys: Sequence[str], state_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each group's state to its value counts.

    If every group has few distinct values, the counts are repartitioned by group once and reused
    without further shuffles. Otherwise groups stay spread across partitions, and each iteration
    uses a lookup join.
    """
    group_sizes = counts.groupBy(*keys).count()
    if group_sizes.filter(F.col("count") > MAX_VALUES_PER_TASK).isEmpty():
        partitioned_counts = counts.repartition(*keys)
        return lambda state: partitioned_counts.join(state.hint("merge"), list(keys))
    return lambda state: lookup(
        counts, state, keys, "inner", dimension_bytes=state_bytes
    )


def sigma_clipped_limits(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sigmas: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Return per-group limits at ``sigmas`` standard deviations around the sigma-clipped mean.

    Each iteration drops values more than ``sigmas`` sample standard deviations from the mean of
    the current inliers. The input is scanned once; iterations run on the distinct value counts.
    """
    counts = materialize(value_counts(df, keys, value), "value-counts")
    initial_state = describe_counts(counts, keys, MEDIAN).withColumn(
        "n_kept", F.col("n_numeric")
    )
    state = materialize(initial_state, "clipping-state")
    join_state = _make_state_joiner(counts, keys, measure_bytes(state))

    # A group's inliers always form a single interval, so its min and max fully identify them.
    value = F.col("value")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    center = F.when(min_value < max_value, F.col("value_mean")).otherwise(min_value)
    margin = F.when(min_value < max_value, sigmas * F.col("value_stddev")).otherwise(
        0.0
    )
    is_inlier = value.between(min_value, max_value) & (F.abs(value - center) <= margin)
    moments = _inlier_moments()
    # Converged groups don't change, so all iterations go into one plan with no convergence check.
    for _ in range(max_passes):
        state = join_state(state).filter(is_inlier).groupBy(*keys).agg(*moments)

    limits = [
        (center - margin).alias("low_limit"),
        (center + margin).alias("high_limit"),
    ]
    return state.select(*keys, "n_numeric", "n_kept", *limits)
