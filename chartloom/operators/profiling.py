"""Column profiling: size, cardinality and data type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from chartloom.functions.columns import column, zero_if_null, total
from chartloom.functions.numbers import is_number
from chartloom.functions.sizes import cell_bytes, fixed_bytes, text_bytes
from chartloom.functions.times import to_date, parse_timestamp
from chartloom.operators.frames import aggregate_to_rows, constant_rows

_TEMPORAL_TYPES = DateType | TimestampType | TimestampNTZType


def _type_name(field: StructField) -> str:
    return field.dataType.simpleString().partition("(")[0]


def column_sizes(df: DataFrame) -> DataFrame:
    """Compute table shape and each column's type, non-null count and logical bytes in one pass."""
    n_rows = F.count("*")
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": field.name,
                "data_type": _type_name(field),
                "n_rows": n_rows,
                "n_columns": len(df.schema),
                "n_filled": F.count(column(field.name)),
                "n_bytes": total(cell_bytes(field)),
            }
            for field in df.schema
        ),
    )


def _canonical_text(field: StructField) -> Column:
    """Cast to a string that preserves equality, regardless of time zone or the sign of zero."""
    value = column(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, FloatType | DoubleType):
        value = value + 0.0
    return value.cast("string").alias(field.name)


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``entry_text``, with ``keep`` as ID columns."""
    string_df = df.select(
        *keep, *(_canonical_text(df.schema[name]) for name in columns)
    )
    return string_df.unpivot(list(keep), None, "column_name", "entry_text")


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per distinct value of each column, including null, in one shuffle."""
    return (
        cells(df, columns)
        .groupBy("column_name", "entry_text")
        .agg(F.count("*").alias("n_rows"))
    )


def _declared_kind(field: StructField) -> str:
    if isinstance(field.dataType, _TEMPORAL_TYPES):
        return "temporal"
    return "numeric" if isinstance(field.dataType, NumericType) else "string"


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count, exact distinct count and logical bytes.

    ``kind`` is numeric, temporal or string, based on the schema. For strings, ``n_numeric`` and
    ``n_temporal`` count values that parse as numbers or times. Each distinct value is tested once.
    """
    text = F.col("entry_text")
    string_cols = [
        field.name for field in df.schema if _declared_kind(field) == "string"
    ]
    is_string = F.col("column_name").isin(string_cols)
    is_temporal = to_date(text).isNotNull() | parse_timestamp(text).isNotNull()
    metrics = {
        "n_rows": total("n_rows"),
        "n_filled": total("n_rows", text.isNotNull()),
        "n_distinct": F.count(text),
        "n_numeric": total("n_rows", is_string & is_number(text)),
        "n_temporal": total("n_rows", is_string & is_temporal),
        "n_bytes": total(F.col("n_rows") * text_bytes(text)),
    }
    metrics_df = (
        column_value_counts(df, df.columns)
        .groupBy("column_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    schema_df = constant_rows(
        df.sparkSession,
        (
            {
                "column_name": f.name,
                "kind": _declared_kind(f),
                "width": fixed_bytes(f) or 0,
            }
            for f in df.schema
        ),
    )
    profile = schema_df.join(metrics_df, "column_name", "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )
    fixed_size = F.when(F.col("width") > 0, F.col("width") * F.col("n_rows"))
    return profile.withColumn("n_bytes", F.coalesce(fixed_size, "n_bytes")).drop(
        "width"
    )


def recommend_storage(
    df: DataFrame, max_distinct_ratio: float = 0.5, mixed_ratio: float = 0.1
) -> DataFrame:
    """Recommend storing each column as ``numeric``, ``temporal``, ``categorical`` or ``text``.

    Args:
        max_distinct_ratio: Maximum ratio of distinct values to rows for dictionary encoding.
        mixed_ratio: Minimum fraction of numeric values for a column to count as mixed numbers
            and text. Mixed columns stay text, since either conversion would lose information.
    """
    n_filled = F.col("n_filled")
    is_string = F.col("kind") == "string"
    recommendation = (
        F.when(~is_string, F.col("kind"))
        .when(n_filled == 0, "text")
        .when(F.col("n_numeric") == n_filled, "numeric")
        .when(F.col("n_temporal") == n_filled, "temporal")
        .when(F.try_divide("n_numeric", n_filled) >= mixed_ratio, "text")
        .when(F.try_divide("n_distinct", "n_rows") <= max_distinct_ratio, "categorical")
        .otherwise("text")
    )
    return column_profile(df).select(
        "column_name",
        "n_filled",
        "n_distinct",
        F.when(is_string, F.col("n_numeric")).alias("n_numeric"),
        recommendation.alias("advice"),
    )


def savings_report(sizes: DataFrame, label: str, target_pct: float) -> DataFrame:
    """Add a ``total`` row and each row's reduction from ``bytes_before`` to ``bytes_after``.

    ``label`` is the column that identifies each row. Other dimensions are null in the total row.
    """
    size_cols = ["bytes_before", "bytes_after"]
    group_cols = [name for name in sizes.columns if name not in size_cols]
    with_total = sizes.groupingSets([group_cols, []], *group_cols).agg(
        *(F.sum(name).alias(name) for name in size_cols)
    )
    reduction = 100 * (1 - F.try_divide("bytes_after", "bytes_before"))
    bytes_saved = F.col("bytes_before") - F.col("bytes_after")
    meets_target = bytes_saved * 100 >= F.col("bytes_before") * target_pct
    return with_total.withColumns(
        {
            label: F.coalesce(label, F.lit("total")),
            "reduction_pct": reduction,
            "meets_target": F.when(reduction.isNotNull(), meets_target),
        }
    )
