"""Left joins with cardinality validation and match reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import zero_if_null, total
from chartloom.functions.numbers import percent
from chartloom.operators.lookup import (
    BUCKET_SALT,
    LANE,
    broadcast_bytes,
    bucket_salt_columns,
    lookup,
)

MATCHED = "both"
UNMATCHED = "left_only"

_MAX_KEYS_IN_ERROR = 5


class DuplicateKeyError(ValueError):
    """Raised when a unique key has duplicates. ``examples`` holds the first offending values."""

    def __init__(self, table: str, keys: Sequence[str], examples: list[tuple]):
        self.examples = examples
        formatted = "; ".join(
            ", ".join("null" if value is None else repr(value) for value in example)
            for example in examples
        )
        super().__init__(
            f"{', '.join(keys)} repeats in {table}, for example: {formatted}"
        )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in ``n_rows``. Null is treated as a regular key."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def require_unique(
    df: DataFrame, keys: Sequence[str], table: str = "the table"
) -> None:
    """Eagerly check that keys are unique, raising ``DuplicateKeyError`` if not.

    A check inside the query plan could be optimized away, and would miss unmatched keys.
    """
    duplicates = repeated_keys(df, [*keys, *bucket_salt_columns(df)])
    examples = duplicates.select(*keys).orderBy(*keys).take(_MAX_KEYS_IN_ERROR)
    if examples:
        raise DuplicateKeyError(table, keys, [tuple(row) for row in examples])


def _with_match_marker(right: DataFrame, right_on: str) -> DataFrame:
    return right.withColumns({"_key": F.col(right_on), "_matched": F.lit(True)})


def right_broadcast_bytes(right: DataFrame, right_on: str) -> int | None:
    """Return the ``broadcast_bytes`` that ``left_join`` uses to decide whether to broadcast."""
    return broadcast_bytes(_with_match_marker(right, right_on))


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    *,
    right_name: str = "the right table",
    suffixes: tuple[str, str] = ("_left", "_right"),
    indicator: str | None = None,
    validate: bool = True,
    null_safe: bool = False,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-one left join, keeping both join key columns.

    Args:
        right_name: Name of the right table in error messages.
        suffixes: Appended to column names present on both sides. One may be empty.
        indicator: Name of an appended column that labels each row ``both`` or ``left_only``.
        validate: Raise if a right key is duplicated, even one that no left row references.
        null_safe: Whether a null key matches a null key.
        left_keys: The left join key from a cheaper source; see ``fact_keys`` in ``lookup``.
    """
    common_columns = set(left.columns) & set(right.columns) - {BUCKET_SALT, LANE}
    if common_columns and suffixes[0] == suffixes[1]:
        raise ValueError(
            f"Equal suffixes cannot tell apart the columns {sorted(common_columns)}."
        )
    if validate:
        require_unique(right, [right_on], right_name)

    left_renames, right_renames = (
        {name: name + suffix for name in common_columns} for suffix in suffixes
    )
    joined = lookup(
        left.withColumnsRenamed(left_renames),
        _with_match_marker(right, right_on).withColumnsRenamed(right_renames),
        {left_renames.get(left_on, left_on): "_key"},
        fact_keys=left_keys,
        null_safe=null_safe,
    )
    if indicator:
        label = F.when(F.col("_matched"), MATCHED).otherwise(UNMATCHED)
        joined = joined.withColumn(indicator, label)
    return joined.drop("_matched")


def match_counts(indicator: str) -> dict[str, Column]:
    """Return aggregate expressions that count the matched and unmatched rows of a join result."""
    labels = {"n_matched": MATCHED, "n_unmatched": UNMATCHED}
    return {
        name: F.count_if(F.col(indicator) == label) for name, label in labels.items()
    }


def _rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key"), *bucket_salt_columns(df)).agg(
        F.count("*").alias(name)
    )


def audit_left_join(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Report row counts before and after a left join, with unmatched rows broken down by cause.

    Only per-key counts are joined, which gives the same results as joining the rows. Co-bucketed
    tables are counted and joined without a shuffle; both must then have their salt column.
    """
    salt_columns = bucket_salt_columns(left) or bucket_salt_columns(right)
    key_counts = _rows_per_key(left, left_on, "n_left").join(
        _rows_per_key(right, right_on, "n_right"), ["key", *salt_columns], "left"
    )
    has_key = F.col("key").isNotNull()
    is_matched = F.col("n_right").isNotNull()
    return key_counts.agg(
        total("n_left").alias("rows_before"),
        total(F.col("n_left") * F.coalesce("n_right", F.lit(1))).alias("rows_after"),
        total("n_left", is_matched).alias("n_matched"),
        total("n_left", ~has_key).alias("n_null_key"),
        total("n_left", has_key & ~is_matched).alias("n_orphan"),
        percent(total("n_left", ~is_matched), total("n_left")).alias("unmatched_pct"),
    )


def fanout_keys(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Return each duplicate right key, its row count per side, and the rows a join would add."""
    duplicates = repeated_keys(right, [right_on]).toDF("key", "n_right")
    return duplicates.join(
        _rows_per_key(left, left_on, "n_left"), "key", "left"
    ).select(
        F.col("key").alias(right_on),
        "n_right",
        zero_if_null("n_left").alias("n_left"),
        (zero_if_null("n_left") * (F.col("n_right") - 1)).alias("extra_rows"),
    )
