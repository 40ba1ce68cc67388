"""Row numbers and running sums in sort order, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, zero_if_null
from chartloom.operators.lookup import lookup
from chartloom.workspace import materialize


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``_range``) and row ID (``_serial``)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    return materialize(sorted_df.withColumns(id_cols), "sorted-ranges")


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number that restarts for each non-null group of ``within``.

    Range partitions are sorted and numbered independently, then offset by the number of
    preceding rows. The result is deterministic only if the ordering has no ties.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order_by])
    keys = [*within, "_range"]
    stats = sorted_df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    window = Window.partitionBy(*within or [F.lit(0)]).orderBy("_range")
    offset = F.sum("n").over(window) - F.col("n") - F.col("first")
    joined = lookup(
        sorted_df, stats.select(*keys, offset.alias("_shift")), keys, "inner"
    )
    return joined.withColumn(name, F.col("_serial") + F.col("_shift")).drop(
        "_range", "_serial", "_shift"
    )


def with_running_sums(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running sum per group for each ``name: column`` entry in ``sums``.

    Like ``with_position``, this processes range partitions independently, regardless of group
    size. The keys and the summed columns must not be null.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order_by])
    keys = [*within, "_range"]
    offset_cols = {name: f"_before_{name}" for name in sums}
    preceding = Window.partitionBy(*within).orderBy("_range")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    totals = sorted_df.groupBy(*keys).agg(
        *(F.sum(col).alias(name) for name, col in sums.items())
    )
    offsets = totals.select(
        *keys, *(F.sum(name).over(preceding).alias(offset_cols[name]) for name in sums)
    )
    # Only a group that starts in an earlier partition has an offset: at most one per partition.
    joined = lookup(sorted_df, offsets.dropna(), keys)
    window = Window.partitionBy(*keys).orderBy("_serial")
    running_sums = {
        name: F.sum(sums[name]).over(window) + zero_if_null(offset_cols[name])
        for name in sums
    }
    return joined.withColumns(running_sums).drop(
        "_range", "_serial", *offset_cols.values()
    )
