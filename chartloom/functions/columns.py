"""Shared helpers for building column expressions."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and backticks literally. Columns pass through."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def present(*values: ColumnOrName) -> Column:
    """Return whether all values are non-null. Supports predicate pushdown, unlike ``dropna``."""
    return all_of(column(value).isNotNull() for value in values)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(value), F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none do."""
    return zero_if_null(
        F.sum(column(value) if where is None else F.when(where, column(value)))
    )


def row_hash(column_names: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Includes null flags, as Spark's hash skips nulls."""
    values = [column(name) for name in column_names]
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array of numbers, strings or structs from one JSON literal, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(bounds: Sequence[int], value: ColumnOrName) -> Column:
    """Count the ``bounds`` less than ``value`` by binary search. They must be sorted ascending."""
    bounds_array, value = literal_array(bounds, "long"), column(value)
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) < value, acc + step
        ).otherwise(acc)

    return F.aggregate(literal_array(steps, "int"), F.lit(0), advance)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap the value in a generator to block pushdown of downstream filters.

    The optimizer pushes a filter below a projection by inlining the projected expression into
    it, once per reference. It cannot do so with the output of a generator.
    """
    return F.explode(F.array(value))
