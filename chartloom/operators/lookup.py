"""Many-to-one join used by all jobs: broadcast for small dimensions, salted otherwise."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import all_of, column, literal_array, total
from chartloom.functions.sizes import OFFSET_BYTES, cell_bytes, fixed_bytes
from chartloom.session import shuffle_partitions

JoinType = Literal["left", "inner", "left_semi", "left_anti"]
LookupKeys = Mapping[str, str] | Sequence[str]

# Session config keys and their defaults.
BROADCAST_BYTES = "spark.chartloom.broadcastBytes"
HOT_KEY_ROWS = "spark.chartloom.hotKeyRows"
_DEFAULTS = {BROADCAST_BYTES: 64 * 1024**2, HOT_KEY_ROWS: 200_000}

# Per-row hash table overhead, excluding the values.
ROW_OVERHEAD_BYTES = 48

# Extra join key for co-bucketed tables. Added by ``with_salts``.
BUCKET_SALT = "_bucket_salt"
# Extra join key for tables co-partitioned for several joins. Added by ``copartition_by_lane``.
LANE = "_lane"

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 50
# Hot key cap per shuffle partition. Any further key holds under a quarter of one task's rows.
_HOT_KEYS_PER_PARTITION = 4
# Keys with fewer rows than this are never worth splitting.
_MIN_SHARE_ROWS = 200


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return _get_int_setting(spark, BROADCAST_BYTES)


def hot_key_limit(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return _get_int_setting(spark, HOT_KEY_ROWS)


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the broadcast size of each row of ``df``, in bytes."""
    return sum((cell_bytes(field) for field in df.schema), F.lit(ROW_OVERHEAD_BYTES))


def measure_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` from its rows rather than estimating from files."""
    return df.agg(total(row_bytes(df))).first()[0]


def broadcast_bytes(df: DataFrame) -> int | None:
    """Return the measured size of ``df``, or None if its row count alone rules out a broadcast."""
    min_row_bytes = ROW_OVERHEAD_BYTES + sum(
        fixed_bytes(field) or OFFSET_BYTES for field in df.schema
    )
    exceeds_limit = df.count() * min_row_bytes > broadcast_limit(df.sparkSession)
    return None if exceeds_limit else measure_bytes(df)


def fits_broadcast(spark: SparkSession, n_bytes: int | None) -> bool:
    """Return whether a size is known and within ``spark.chartloom.broadcastBytes``."""
    return n_bytes is not None and n_bytes <= broadcast_limit(spark)


def _skew_threshold(df: DataFrame) -> int:
    """Return the per-key row count that would skew a shuffle: a quarter of an average partition."""
    max_hot_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return max(df.count() // max_hot_keys, _MIN_SHARE_ROWS)


def hot_keys(
    keys: DataFrame, min_rows: int, counted_in: str | None = None
) -> DataFrame | None:
    """Find the value combinations in ``keys`` with at least ``min_rows`` rows, or return None.

    Each result row holds ``_hot_hash``, the key's ``xxhash64``, and ``_n_salts``, the number of
    tasks to spread it over. The result is capped at a few keys per shuffle partition, so it can
    be broadcast.

    Args:
        counted_in: Column holding each key's row count. If omitted, counts are estimated from a
            sample. This only affects how rows are partitioned, never which rows are used.
    """
    spark = keys.sparkSession
    key_hash = F.xxhash64(
        *(column(name) for name in keys.columns if name != counted_in)
    )
    if counted_in:
        n_rows = F.sum(column(counted_in))
    else:
        fraction = min(1.0, _SAMPLE_HITS / min_rows)
        keys, n_rows = keys.sample(fraction=fraction, seed=0), F.count("*") / fraction
    n_partitions = shuffle_partitions(spark)
    n_salts = F.least(F.floor(F.col("n_rows") / min_rows) + 1, F.lit(n_partitions))
    top_keys = (
        keys.groupBy(key_hash.alias("_hot_hash"))
        .agg(n_rows.alias("n_rows"))
        .filter(F.col("n_rows") >= min_rows)
        .orderBy(F.desc("n_rows"), "_hot_hash")
        .limit(_HOT_KEYS_PER_PARTITION * n_partitions)
        .select("_hot_hash", n_salts.alias("_n_salts"))
    )
    collected = [row.asDict() for row in top_keys.collect()]
    if not collected:
        return None
    records = literal_array(collected, "struct<_hot_hash: long, _n_salts: int>")
    return F.broadcast(spark.range(0, 1, numPartitions=1).select(F.inline(records)))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot key rows (or None) by ``spark.chartloom.hotKeyRows``."""
    hot = hot_keys(df.select(*keys), _get_int_setting(df.sparkSession, HOT_KEY_ROWS))
    if hot is None:
        return df, None
    is_hot = F.xxhash64(*keys) == F.col("_hot_hash")
    return df.join(hot, is_hot, "left_anti"), df.join(hot, is_hot, "left_semi")


def _key_pairs(on: LookupKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    key_pairs: Mapping[str, str],
    hot: DataFrame,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of hot keys and replicate the matching dimension rows for every salt."""

    def add_salt(df: DataFrame, keys: Iterable[Column], salt: Column) -> DataFrame:
        joined = df.join(hot, F.xxhash64(*keys) == F.col("_hot_hash"), "left")
        return joined.withColumn(name, salt).drop(*hot.columns)

    n_salts = F.coalesce("_n_salts", F.lit(1))
    cast_keys = (
        column(dim_key).try_cast(facts.schema[fact_key].dataType)
        for fact_key, dim_key in key_pairs.items()
    )
    # Salt by input partition ID. Unlike a random number it is stable across task retries,
    # and unlike a row hash it also spreads identical rows.
    return (
        add_salt(facts, map(column, key_pairs), F.spark_partition_id() % n_salts),
        add_salt(dimension, cast_keys, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def with_salts(
    facts: DataFrame, dimension: DataFrame, on: LookupKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a ``BUCKET_SALT`` column to both sides of a ``lookup``. It is 0 except for hot keys.

    Once co-bucketed by their keys and this salt, the tables join without skew or a shuffle.
    """
    key_pairs = _key_pairs(on)
    hot = hot_keys(
        facts.select(*map(column, key_pairs)),
        _get_int_setting(facts.sparkSession, HOT_KEY_ROWS),
    )
    if hot is None:
        return facts.withColumn(BUCKET_SALT, F.lit(0)), dimension.withColumn(
            BUCKET_SALT, F.lit(0)
        )
    return _salt_hot_keys(facts, dimension, key_pairs, hot, BUCKET_SALT)


def bucket_salt_columns(df: DataFrame) -> list[str]:
    """Return the salt column, if any, that a bucketed table's projections need for ``lookup``."""
    return [BUCKET_SALT] if BUCKET_SALT in df.columns else []


def apply_preserving_buckets(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that shuffles a bucketed table, then restore its bucket partitioning.

    The table it is co-bucketed with can then still be joined without being shuffled.
    """
    metadata = df.schema[BUCKET_SALT].metadata
    temp_salt = "_carried_salt"
    transformed = transform(
        df.withColumnRenamed(BUCKET_SALT, temp_salt)
    ).withColumnRenamed(temp_salt, BUCKET_SALT)
    derived = transformed.withMetadata(BUCKET_SALT, metadata | {"is_derived": True})
    return derived.repartition(metadata["n_buckets"], key, BUCKET_SALT)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    on: LookupKeys,
    how: JoinType,
    null_safe: bool,
    hot: DataFrame | None = None,
) -> DataFrame:
    key_pairs = _key_pairs(on)
    if hot is not None:
        salted_sides = _salt_hot_keys(facts, dimension, key_pairs, hot, "_salt")
        return _join(
            *salted_sides, key_pairs | {"_salt": "_salt"}, how, null_safe
        ).drop("_salt")
    aliases = {
        name: f"_dimension_key_{index}" for index, name in enumerate(key_pairs.values())
    }
    keys = zip(map(column, key_pairs), map(F.col, aliases.values()))
    condition = all_of(a.eqNullSafe(b) if null_safe else a == b for a, b in keys)
    return facts.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _bucketed_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: LookupKeys,
    how: JoinType,
    null_safe: bool,
) -> DataFrame:
    if bucket_salt_columns(facts) != bucket_salt_columns(dimension):
        raise ValueError(
            f"Bucketed tables must meet each other first, both with {BUCKET_SALT}."
        )
    metadata = dimension.schema[BUCKET_SALT].metadata
    # Measuring a derived table would compute it twice, and a sort-merge join is safe at any size.
    bucket_bytes = (
        None
        if "is_derived" in metadata
        else measure_bytes(dimension) // metadata["n_buckets"]
    )
    join_hint = (
        "shuffle_hash" if fits_broadcast(facts.sparkSession, bucket_bytes) else "merge"
    )
    key_pairs = _key_pairs(on) | {BUCKET_SALT: BUCKET_SALT}
    return _join(facts, dimension.hint(join_hint), key_pairs, how, null_safe).drop(
        BUCKET_SALT
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: LookupKeys,
    how: JoinType = "left",
    *,
    dimension_bytes: int | None = None,
    fact_keys: DataFrame | None = None,
    counted_in: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Enrich each fact row with the non-key columns of its matching dimension row.

    A dimension within ``spark.chartloom.broadcastBytes`` is broadcast. Otherwise both sides are
    shuffled; fact rows with a hot key, including null, are salted across several partitions, and
    the matching dimension row is replicated to each. Tables with a ``BUCKET_SALT`` are stored
    pre-salted and are joined without a shuffle, as are two tables with a ``LANE``.

    Args:
        on: Join key columns of the facts, mapped to those of the dimension if named differently.
        dimension_bytes: An upper bound on the dimension's size, to avoid measuring it.
        fact_keys: The key columns of the facts from a cheaper source, such as the table before
            an earlier join. Used to detect hot keys.
        counted_in: An extra column of ``fact_keys`` that holds the number of fact rows per key.
        null_safe: Whether a null key matches a null key.
    """
    if LANE in facts.columns and LANE in dimension.columns:
        key_pairs = _key_pairs(on) | {LANE: LANE}
        return _join(facts, dimension.hint("shuffle_hash"), key_pairs, how, null_safe)
    if bucket_salt_columns(facts) or bucket_salt_columns(dimension):
        return _bucketed_join(facts, dimension, on, how, null_safe)
    spark = facts.sparkSession
    n_bytes = broadcast_bytes(dimension) if dimension_bytes is None else dimension_bytes
    if fits_broadcast(spark, n_bytes):
        return _join(facts, F.broadcast(dimension), on, how, null_safe)

    if n_bytes is not None and fits_broadcast(
        spark, n_bytes // shuffle_partitions(spark)
    ):
        # Each dimension partition fits in memory, so use a hash join to avoid sorting the facts.
        dimension = dimension.hint("shuffle_hash")
    if fact_keys is None:
        fact_keys = facts.select(*map(column, _key_pairs(on)))
    hot = hot_keys(fact_keys, _get_int_setting(spark, HOT_KEY_ROWS), counted_in)
    return _join(facts, dimension, on, how, null_safe, hot)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: LookupKeys,
    how: JoinType = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join like ``lookup`` but skip the size check, for a dimension that grows with the facts.

    Keys that would skew the shuffle are salted. The key columns of the facts are scanned
    eagerly, so they should be cheap to compute.
    """
    keys = facts.select(*map(column, _key_pairs(on)))
    return _join(
        facts, dimension, on, how, null_safe, hot_keys(keys, _skew_threshold(keys))
    )


def with_group_values(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group aggregates to each row, grouping by a non-null ``key``, in one shuffle.

    Regular keys use a window. Rows with a hot key are not shuffled: each task partially
    aggregates them, and the small result is broadcast back. ``df`` is scanned several times,
    so it should be materialized.
    """
    window = Window.partitionBy(key)
    windowed = {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    hot = hot_keys(df.select(key), _skew_threshold(df))
    if hot is None:
        return df.withColumns(windowed)
    is_hot = F.xxhash64(key) == F.col("_hot_hash")
    hot_rows = df.join(hot, is_hot, "left_semi")
    hot_aggregates = hot_rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    regular_rows = df.join(hot, is_hot, "left_anti").withColumns(windowed)
    return regular_rows.unionByName(df.join(F.broadcast(hot_aggregates), key))
