"""Column size and cardinality profiles to guide storage decisions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.operators.frames import union_with_label
from chartloom.operators.profiling import (
    column_profile,
    column_sizes,
    recommend_storage,
)
from chartloom.operators.sketches import approx_column_cardinalities
from chartloom.schemas import OBSERVATIONS
from chartloom.sources.folder import read_records, read_table


def _for_each_table(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = read_records(spark, data_dir).by_name()
    return union_with_label(
        "table_name", {name: profile_fn(df) for name, df in tables.items()}
    )


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shape, and each column's type and logical size."""
    sizes = _for_each_table(spark, data_dir, column_sizes).drop("n_filled")
    return sizes.withColumn(
        "table_bytes", F.sum("n_bytes").over(Window.partitionBy("table_name"))
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank observation columns by size. A low ``distinct_ratio`` favours dictionary encoding."""
    size_window = Window.orderBy(F.desc("n_bytes"), "column_name")
    return column_profile(read_table(spark, data_dir, OBSERVATIONS)).select(
        "column_name",
        "n_bytes",
        "n_distinct",
        F.try_divide("n_distinct", "n_rows").alias("distinct_ratio"),
        F.row_number().over(size_window).alias("rank_no"),
    )


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count in one scan per table, shuffling only sketches."""
    return _for_each_table(spark, data_dir, approx_column_cardinalities)


def recommend_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as numeric, temporal, categorical or text from its type and content."""
    return _for_each_table(spark, data_dir, recommend_storage)
