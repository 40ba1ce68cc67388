"""Data quality checks that count and flag issues without modifying or dropping input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from chartloom.functions.columns import column, zero_if_null, row_hash, total
from chartloom.functions.numbers import is_out_of_range, is_non_numeric, percent
from chartloom.operators.frames import aggregate_to_rows


def _is_missing(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def column_checks(df: DataFrame, mixed_columns: Sequence[str] = ()) -> DataFrame:
    """Count missing values in every column and non-numeric values in ``mixed_columns``.

    Runs in one pass. Null and NaN count as missing; empty strings and text like ``None`` do not.
    """
    checks = [("missing", field.name, _is_missing(field)) for field in df.schema]
    checks += [("non_numeric", name, is_non_numeric(name)) for name in mixed_columns]
    n_rows = F.count("*")
    return aggregate_to_rows(
        df,
        (
            {
                "check_name": check,
                "column_name": name,
                "n_rows": n_rows,
                "n_found": F.count_if(condition),
            }
            for check, name, condition in checks
        ),
    )


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize duplicate keys. Nulls compare equal; a key seen three times has 2 surplus rows.

    Composite keys are hashed to 128 bits to reduce shuffle size. With a trillion keys, the
    probability of any hash collision is about 1e-15.
    """
    group_keys = keys if len(keys) == 1 else [row_hash(keys, seed) for seed in (1, 2)]
    key_counts = df.groupBy(*group_keys).agg(F.count("*").alias("_size"))
    return key_counts.agg(
        total("_size").alias("n_rows"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("_size") > 1).alias("repeated_keys"),
        total(F.col("_size") - 1).alias("surplus_rows"),
        zero_if_null(F.max("_size")).alias("largest_group"),
    )


def text_examples(
    df: DataFrame, value_col: str, n: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``n`` rows with a non-null, non-numeric value, without deduplicating.

    With ``order_by``, return the first rows. Otherwise the rows are arbitrary and tasks stop early.
    """
    non_numeric_df = df.filter(is_non_numeric(value_col))
    return (non_numeric_df.orderBy(*order_by) if order_by else non_numeric_df).limit(n)


def outside_limits_summary(
    df: DataFrame, limits: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count the non-null and strictly out-of-range values of each column in ``limits``.

    The percentage is relative to the non-null count, and is null if that count is zero.
    """

    def summarize_column(name: str) -> dict:
        n_values = F.count(column(name))
        n_outside = F.count_if(is_out_of_range(name, limits[name]))
        return {
            "column_name": name,
            "n_values": n_values,
            "n_outside": n_outside,
            "outside_pct": percent(n_outside, n_values),
        }

    return aggregate_to_rows(df, map(summarize_column, limits))
