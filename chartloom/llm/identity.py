"""Compute a distinct hash for every row, even when ids or entire rows are duplicated.

Without it, operators that hash-partition by id would send all rows that share an id to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.joins import repeated_keys
from chartloom.operators.lookup import lookup
from chartloom.operators.numbering import with_position
from chartloom.workspace import LARGE_WRITE_OPTIONS, materialize


def with_tiebreak(rows: DataFrame) -> DataFrame:
    """Add a ``tiebreak`` column to ``wrap_rows`` output, null unless the ``id`` is duplicated.

    For a duplicate id, it hashes the row's content and its row number among identical rows.
    Identical rows are interchangeable, so the result does not depend on partitioning. A null id is
    treated like any other. If all ids are unique, the check reads only the ``id`` column.
    """
    with_null_tiebreak = rows.withColumn("tiebreak", F.lit(None).cast("long"))
    duplicate_ids = materialize(
        repeated_keys(rows, ["id"]).select("id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return with_null_tiebreak

    helper_cols = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    duplicates = lookup(
        rows, duplicate_ids, ["id"], "left_semi", null_safe=True
    ).withColumns(helper_cols)
    # Materialize before the shuffle so that a retried task sees the same serial numbers.
    duplicates = materialize(duplicates, "tied-rows", **LARGE_WRITE_OPTIONS)
    numbered = with_position(duplicates, ["serial"], "number", within=["content"])
    disambiguated = numbered.select(
        *rows.columns, F.xxhash64("content", "number").alias("tiebreak")
    )
    return lookup(
        with_null_tiebreak, duplicate_ids, ["id"], "left_anti", null_safe=True
    ).unionByName(disambiguated)


def identity_hash(seed: int | str) -> Column:
    """Return a seeded 64-bit hash of ``id`` and ``tiebreak``, or of ``id`` alone if unique."""
    return F.xxhash64(F.lit(seed), "id", "tiebreak")
