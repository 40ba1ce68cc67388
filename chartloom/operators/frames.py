"""Helpers for building DataFrames and combining them into reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.session import shuffle_partitions

_COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting very large counts across tasks."""
    n = F.col(count_col)
    batch_start = F.col("_first_copy")
    batch_starts = F.sequence(F.lit(0), n - 1, F.lit(_COPIES_PER_TASK))
    batches = df.filter(n > 0).withColumn("_first_copy", F.explode(batch_starts))
    copy_indices = F.sequence(
        batch_start, F.least(batch_start + _COPIES_PER_TASK, n) - 1
    )
    repartitioned = batches.repartition(shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn("_copy_no", F.explode(copy_indices)).drop(
        "_first_copy", "_copy_no"
    )


def _row_array(rows: Iterable[Mapping[str, Any]]) -> tuple[Column, list[str]]:
    """Convert mappings of name to aggregate or literal into a struct array and its field names."""
    rows = list(rows)
    return F.array(*(F.struct(*map(F.lit, row.values())) for row in rows)), list(
        rows[0]
    )


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute several rows of aggregates in one pass. All rows appear even if ``df`` is empty."""
    array, names = _row_array(rows)
    return df.agg(array.alias("rows")).select(F.inline_outer("rows")).toDF(*names)


def constant_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a small DataFrame of literals that can be read without a Python worker."""
    array, names = _row_array(rows)
    return spark.range(0, 1, numPartitions=1).select(F.inline(array)).toDF(*names)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark``, relying on a union running in the session of its first input."""
    return empty_frame(spark, df.schema).union(df)
