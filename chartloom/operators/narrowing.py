"""Prefilter a large table before a join that matches few of its rows.

Small key sets are pushed down to the scan as an IN list, and larger ones are broadcast. Sets too
large for that are broadcast as a Bloom filter, which is about a twentieth of their size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import all_of, column
from chartloom.operators.frames import union_all
from chartloom.operators.lookup import (
    ROW_OVERHEAD_BYTES,
    broadcast_limit,
    fits_broadcast,
    lookup,
    measure_bytes,
)
from chartloom.workspace import Store, materialize

# Maximum number of values in a pushed-down IN list.
MAX_LISTED_VALUES = 500

# The false positive rate is about 0.1% at BITS_PER_KEY and about a third at MIN_BITS_PER_KEY.
# Below that, the filter is not worth broadcasting.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 4

_FILTER_WORD_COLUMNS = [f"_filter_word_{index}" for index in range(8)]
_BLOCK = "_filter_block"
_PASSES = "_passes_filter"
_BLOCK_BITS = 64 * len(_FILTER_WORD_COLUMNS)
_BLOCK_BYTES = ROW_OVERHEAD_BYTES + 8 * (1 + len(_FILTER_WORD_COLUMNS))


class KeyFilter:
    """A blocked Bloom filter over all columns of ``keys`` (Putze, Sanders and Singler, 2007).

    Each key hashes to a block of eight words and sets one bit in each. The filter is a table of
    blocks built in parallel by a grouped ``bit_or``, and probed with a single broadcast join.
    """

    def __init__(self, keys: DataFrame, n_blocks: int, store: Store):
        # Cast before hashing, since equal numbers of different types hash differently.
        key_hash = F.xxhash64(
            *(column(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        self._block = F.pmod(key_hash, F.lit(n_blocks))
        self._bits = {
            word: _bit_mask(F.xxhash64(key_hash), index)
            for index, word in enumerate(_FILTER_WORD_COLUMNS)
        }
        words = (F.bit_or(mask).alias(word) for word, mask in self._bits.items())
        self._blocks = store(
            keys.groupBy(self._block.alias(_BLOCK)).agg(*words), "key-filter"
        )

    @classmethod
    def of(cls, keys: DataFrame, store: Store = materialize) -> "KeyFilter | None":
        """Build a filter for ``keys``, or return None if no useful one fits the broadcast limit."""
        n_keys = keys.count()
        target_blocks = max(math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS), 1)
        n_blocks = min(
            target_blocks, broadcast_limit(keys.sparkSession) // _BLOCK_BYTES
        )
        is_selective = n_blocks * _BLOCK_BITS > n_keys * MIN_BITS_PER_KEY
        return cls(keys, n_blocks, store) if is_selective else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits.items()
        )
        probed = df.join(
            F.broadcast(self._blocks), self._block == F.col(_BLOCK), "left"
        )
        flagged = probed.withColumn(
            _PASSES, F.coalesce(all_bits_set, F.lit(False))
        ).drop(_BLOCK, *_FILTER_WORD_COLUMNS)
        return flagged.filter(_PASSES).drop(_PASSES), flagged.filter(
            ~F.col(_PASSES)
        ).drop(_PASSES)


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    """Return a single-bit mask whose position is taken from a six-bit slice of the hash."""
    position = F.shiftrightunsigned(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def build_join_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a large table for a join on all columns of ``keys``.

    Unmatched rows are dropped at the scan and never shuffled: all of them if the keys can be
    broadcast, and most if their ``KeyFilter`` can. Otherwise the table is left unchanged.
    """
    if fits_broadcast(keys.sparkSession, measure_bytes(keys)):
        return lambda df: df.join(F.broadcast(keys), keys.columns, "left_semi")
    bloom_filter = KeyFilter.of(keys)
    return lambda df: bloom_filter.split(df)[0] if bloom_filter else df


def split_by_keys(
    df: DataFrame, keys: DataFrame, store: Store = materialize
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and non-matches that can skip the join."""
    bloom_filter = KeyFilter.of(keys, store)
    return bloom_filter.split(df) if bloom_filter else (df, df.limit(0))


def sparse_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], store: Store = materialize
) -> DataFrame:
    """Left join while shuffling few unmatched rows, at the cost of scanning ``left`` twice."""
    candidates, unmatched = split_by_keys(left, right.select(*keys), store)
    return union_all([candidates.join(right, list(keys), "left"), unmatched])


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on all columns of ``keys``, shuffling only the key columns of removed rows.

    Falls back to a plain anti join if neither the keys nor their ``KeyFilter`` can be broadcast.
    """
    if fits_broadcast(keys.sparkSession, measure_bytes(keys)):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    key_columns = keys.columns
    bloom_filter = KeyFilter.of(keys)
    if not bloom_filter:
        return df.join(keys, key_columns, "left_anti").select(*map(column, df.columns))
    candidates, unmatched = bloom_filter.split(df)
    false_positives = candidates.select(*map(column, key_columns)).join(
        keys, key_columns, "left_anti"
    )
    retained_keys = materialize(false_positives, "spared-keys")
    n_bytes = measure_bytes(retained_keys)
    if not fits_broadcast(keys.sparkSession, n_bytes):
        candidates, _ = split_by_keys(candidates, retained_keys)
    retained_rows = lookup(
        candidates,
        retained_keys,
        key_columns,
        "left_semi",
        dimension_bytes=n_bytes,
        fact_keys=retained_keys,
        null_safe=True,
    )
    return unmatched.unionByName(retained_rows)


def pushdown_predicate(values: DataFrame) -> Column:
    """Build a predicate that matches a superset of the values in a single-column DataFrame.

    Uses an IN list, or a min/max range if there are too many values. Unlike a join, the predicate
    is pushed down to the scan, which can then skip non-matching parts of a sorted table.
    """
    ((name, data_type),) = values.dtypes
    value_col = column(name)

    def to_literals(strings: Sequence[str | None]) -> list[Column]:
        return [F.lit(text).cast(data_type) for text in strings if text is not None]

    distinct_rows = (
        values.distinct().select(value_col.cast("string")).take(MAX_LISTED_VALUES + 1)
    )
    if len(distinct_rows) <= MAX_LISTED_VALUES:
        return (
            value_col.isin(to_literals([text for (text,) in distinct_rows]))
            | value_col.isNull()
        )
    bounds = values.agg(
        F.min(value_col).cast("string"), F.max(value_col).cast("string")
    ).first()
    return value_col.between(*to_literals(bounds)) | value_col.isNull()
