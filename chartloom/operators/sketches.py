"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Sketches are merged in two stages: within shards of tasks, then across shards. With a single
stage, one task would have to fetch a group's sketch from every scan task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column, total
from chartloom.operators.frames import constant_rows, bind_to_session, union_all
from chartloom.session import clone_session
from chartloom.workspace import materialize

_SHARDS = 256
# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# Gives a rank error of about 0.04%.
_KLL_SIZE = 8192
# A sketch is no larger than its input values, and at most about 200 kB.
_MAX_IN_MEMORY_SKETCHES = 4096


def _with_shard(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    # Sketch aggregates evaluate their input in interpreted mode, so project it here to use codegen.
    return df.select(*columns, (F.spark_partition_id() % _SHARDS).alias("_shard"))


def _hash_non_null(name: str) -> Column:
    # Hash the input because HLL sketches support few types and skip empty strings.
    value = column(name)
    return F.when(value.isNotNull(), F.xxhash64(value)).alias(name)


def _compute_with_sketch_session(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a session configured to keep many sketches in memory per task.

    By default, Spark falls back to sort-based aggregation above 128 groups, taking twice as long.
    """
    sketch_session = clone_session(df.sparkSession)
    sketch_session.conf.set(
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
        _MAX_IN_MEMORY_SKETCHES,
    )
    return bind_to_session(
        df.sparkSession, materialize(bind_to_session(sketch_session, df), "estimates")
    )


def _estimate_distinct(sketch: Column) -> Column:
    # Union the sketch with itself: an unmerged sketch uses an estimator that depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and non-null counts and its approximate distinct count."""
    summaries = [
        F.struct(F.lit(name), F.count(hashes), F.hll_sketch_agg(hashes, _HLL_BITS))
        for name, hashes in zip(df.columns, map(column, df.columns))
    ]
    shard_sketches = (
        _with_shard(df, *map(_hash_non_null, df.columns))
        .groupBy("_shard")
        .agg(F.count("*").alias("n_rows"), F.array(*summaries).alias("columns"))
        .select(
            "n_rows",
            F.inline_outer("columns").alias("column_name", "n_filled", "sketch"),
        )
    )
    columns_df = constant_rows(
        df.sparkSession, ({"column_name": name} for name in df.columns)
    )
    return (
        union_all([shard_sketches, columns_df])
        .groupBy("column_name")
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_filled").alias("n_filled"),
            _estimate_distinct(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_running_distinct(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Count rows and estimate in-period and cumulative distinct counts per key and period.

    The output columns are ``n_rows``, ``approx_in_period`` and ``approx_so_far``.
    """
    shard_sketches = (
        _with_shard(df, *keys, period_col, _hash_non_null(value_col))
        .groupBy(*keys, period_col, "_shard")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(value_col, _HLL_BITS).alias("sketch"),
        )
    )
    period_sketches = shard_sketches.groupBy(*keys, period_col).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    running_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    estimates = period_sketches.withColumn("so_far", running_sketch).select(
        *keys,
        period_col,
        "n_rows",
        _estimate_distinct(F.col("sketch")).alias("approx_in_period"),
        _estimate_distinct(F.col("so_far")).alias("approx_so_far"),
    )
    return _compute_with_sketch_session(estimates)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's exact count (``n_numeric``) and approximate quantiles.

    The values must be doubles, neither null nor NaN. Large groups are randomly downsampled, so
    their estimates can differ slightly between runs.
    """
    shard_sketches = (
        _with_shard(df, *keys, value_col)
        .groupBy(*keys, "_shard")
        .agg(F.kll_sketch_agg_double(value_col, _KLL_SIZE).alias("sketch"))
    )
    group_sketches = shard_sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    )
    estimates = group_sketches.select(
        *keys,
        F.kll_sketch_get_n_double("sketch").alias("n_numeric"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
            for name, p in quantiles.items()
        ),
    )
    return _compute_with_sketch_session(estimates)
