"""Reshaping from long format (a row per measurement) to wide format (a column per attribute)."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column, present
from chartloom.workspace import materialize


def pivot_aggregates(
    agg_func: Callable[[Column], Column],
    pivot_col: str,
    value_col: ColumnOrName,
    columns: Mapping[str, str],
) -> list[Column]:
    """Build a conditional aggregate for each ``name: pivot value`` entry in ``columns``.

    Grouping with these needs one shuffle, whereas ``pivot`` needs two.
    """
    return [
        agg_func(F.when(column(pivot_col) == pivot_value, column(value_col))).alias(
            name
        )
        for name, pivot_value in columns.items()
    ]


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, with the mean for each ``name: pivot value`` in ``columns``."""
    return df.groupBy(*keys).agg(
        *pivot_aggregates(F.avg, pivot_col, value_col, columns)
    )


def _deduplicate_names(base_names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Add numeric suffixes to names that would collide under Spark's case-insensitive matching."""
    seen = {name.casefold() for name in taken} | {""}
    unique_names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name.casefold() in seen:
            suffix += 1
            name = f"{base_name}_{suffix}"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names


def pivot_all_means(
    df: DataFrame, keys: Sequence[str], pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per key, with a column of means named after each distinct pivot value.

    Intermediate rows are stored as sparse maps to avoid shuffling mostly null columns. Like
    ``pivot``, this raises if there are more pivot values than ``spark.sql.pivotMaxValues``.
    """
    means = (
        df.filter(present(pivot_col))
        .groupBy(*keys, pivot_col)
        .agg(F.avg(value_col).alias("mean"))
    )
    entries = F.collect_list(F.struct(column(pivot_col).cast("string"), "mean"))
    sparse_df = materialize(
        means.groupBy(*keys).agg(F.map_from_entries(entries).alias("means")),
        "sparse-rows",
    )

    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_df = sparse_df.select(F.explode(F.map_keys("means"))).distinct()
    pivot_values = sorted(row[0] for row in distinct_df.limit(max_values + 1).collect())
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{pivot_col} has over {max_values} values; raise spark.sql.pivotMaxValues."
        )
    names = _deduplicate_names(pivot_values, taken=keys)
    return sparse_df.select(
        *keys,
        *(
            F.col("means")[value].alias(name)
            for value, name in zip(pivot_values, names)
        ),
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each key, and count the values filled per row in ``n_carried``.

    ``df`` has one row per key and day, so the date range bounds the window size even for hot keys.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def count_non_null() -> Column:
        return sum((column(name).isNotNull().cast("int") for name in columns), F.lit(0))

    filled = df.withColumn("n_carried", count_non_null()).withColumns(
        {
            name: F.last(column(name), ignorenulls=True).over(running_window)
            for name in columns
        }
    )
    return filled.withColumn("n_carried", count_non_null() - F.col("n_carried"))
