"""Reconciliation of two tables that are expected to match.

Differences are usually rare, so rows are first hash-bucketed by key and each bucket is reduced to a
digest using map-side aggregation. Only buckets whose digests differ are compared row by row.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from chartloom.functions.columns import all_of, any_of, column, row_hash, total
from chartloom.operators.lookup import ROW_OVERHEAD_BYTES, fits_broadcast
from chartloom.workspace import materialize

# With this many buckets, a thousand differences require comparing about 1.5% of the rows.
DIGEST_BUCKETS = 65_536
_BUCKET_BYTES = ROW_OVERHEAD_BYTES + 8


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union both tables using common types, with ``_sign`` -1 for before and 1 for after."""
    signed_after = after.select(*map(column, before.columns), F.lit(1).alias("_sign"))
    return before.withColumn("_sign", F.lit(-1)).union(signed_after)


def _hash_with_schema(schema: StructType, columns: Sequence[str]) -> Column:
    """Hash columns cast to their ``schema`` types. The hash is sensitive to null positions."""

    def to_hashable(name: str) -> Column:
        value = column(name).cast(schema[name].dataType)
        is_nested = isinstance(schema[name].dataType, ArrayType | MapType | StructType)
        return F.struct(
            value.isNull(), value, value.cast("string") if is_nested else F.lit(0)
        )

    return F.xxhash64(F.lit(0), *map(to_hashable, columns))


def filter_differing_buckets(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    n_buckets: int = DIGEST_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the key buckets whose digests differ.

    A digest is a bucket's row count and the sum of its 64-bit row hashes. Computing the digests
    scans both tables, and each task shuffles at most one row per bucket.
    """
    if not fits_broadcast(before.sparkSession, n_buckets * _BUCKET_BYTES):
        return before, after
    combined = _union_with_sign(before, after)
    bucket = F.pmod(_hash_with_schema(combined.schema, keys), F.lit(n_buckets))
    sign = F.col("_sign")
    content_hash = _hash_with_schema(combined.schema, before.columns).cast(
        "decimal(20,0)"
    )
    differs = (F.sum(sign) != 0) | (
        F.sum(sign.cast("decimal(1,0)") * content_hash) != 0
    )
    digests = combined.groupBy(bucket.alias("_bucket")).agg(differs.alias("differs"))
    differing_buckets = F.broadcast(
        materialize(digests.filter("differs").select("_bucket"), "buckets")
    )
    return tuple(
        df.join(differing_buckets, bucket == F.col("_bucket"), "semi")
        for df in (before, after)
    )


def unmatched_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff keyless tables, returning distinct rows with a nonzero count delta (``n_gained``)."""
    combined = _union_with_sign(
        *filter_differing_buckets(before, after, before.columns)
    )
    deltas = combined.groupBy(*map(column, before.columns)).agg(
        F.sum("_sign").alias("n_gained")
    )
    return deltas.filter(F.col("n_gained") != 0)


def reconcile(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float | Decimal] | None = None,
    n_buckets: int = DIGEST_BUCKETS,
) -> DataFrame:
    """Return the mismatched keys, with value columns suffixed ``_before`` and ``_after``.

    ``verdict`` is ``missing`` for a key only in ``before``, ``extra`` for one only in ``after``,
    and ``different`` otherwise. Comparisons are null-safe, and numbers may differ by their
    column's tolerance. Each input must have one row per key, and is read twice.
    """
    before, after = filter_differing_buckets(before, after, keys, n_buckets)
    tolerances = tolerances or {}
    value_cols = [name for name in before.columns if name not in keys]

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        renamed = [column(name).alias(name + suffix) for name in [*keys, *value_cols]]
        return df.select(*renamed, F.lit(True).alias("_found" + suffix))

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return column(name + "_before"), column(name + "_after")

    def differs(name: str) -> Column:
        old, new = get_column_pair(name)
        if name not in tolerances:
            return ~old.eqNullSafe(new)
        exceeds_tolerance = F.coalesce(
            F.abs(old - new) > F.lit(tolerances[name]), F.lit(True)
        )
        return ~old.eqNullSafe(new) & exceeds_tolerance

    join_condition = all_of(
        old.eqNullSafe(new) for old, new in map(get_column_pair, keys)
    )
    verdict = (
        F.when(F.col("_found_after").isNull(), "missing")
        .when(F.col("_found_before").isNull(), "extra")
        .when(any_of(map(differs, value_cols)), "different")
    )
    joined = add_suffix(before, "_before").join(
        add_suffix(after, "_after"), join_condition, "full"
    )
    return joined.select(
        *(F.coalesce(*get_column_pair(name)).alias(name) for name in keys),
        verdict.alias("verdict"),
        *(value for name in value_cols for value in get_column_pair(name)),
    ).filter(F.col("verdict").isNotNull())


def checksum_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    """Build order-independent aggregates: the row count and the sum of 64-bit row hashes."""
    return {
        "n_rows": F.count("*"),
        "hash_sum": total(row_hash(columns).cast("decimal(28,0)")),
    }


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Compute ``checksum_aggregates`` over all columns.

    This takes one scan and shuffles no input rows; a row-by-row comparison shuffles both tables.
    """
    n_rows, hash_sum = df.agg(*checksum_aggregates(df.columns).values()).first()
    return n_rows, int(hash_sum)
