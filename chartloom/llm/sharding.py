"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node at or after the hash
of its key. If that node's shard is at capacity, the row overflows clockwise. This guarantees
balance, and adding a shard moves few rows other than those assigned to it.

Rows are assigned in ring order, with overflow queued for the following nodes. Each node therefore
receives a contiguous range of ranks, and the ranges can be computed from per-node row counts alone.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import (
    column,
    literal_array,
    count_below,
    hash_to_unit_interval,
)
from chartloom.llm.identity import identity_hash, with_tiebreak
from chartloom.llm.rows import unwrap_rows, wrap_rows
from chartloom.operators.lookup import lookup
from chartloom.workspace import materialize

# Each node's rows are ranked in buckets of about this size to spread a hot key across tasks.
ROWS_PER_BUCKET = 50_000


class _ShardAllocation(NamedTuple):
    """Maps ranks from ``first_rank`` up to the next allocation to slots from ``first_slot`` on."""

    first_rank: int
    shard: int
    first_slot: int


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each node's (position, shard) in ring order. Positions are independent per shard."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(b"%d/%d" % (shard, node)).digest()[:8], signed=True
        )

    nodes = range(virtual_nodes)
    return sorted(
        (hash_node(shard, node), shard) for shard in range(n_shards) for node in nodes
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the row capacity of each shard. Capacities differ by at most one."""
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _allocate_rows(
    shards: Sequence[int], rows_per_node: Sequence[int], capacities: Sequence[int]
) -> list[_ShardAllocation]:
    """Traverse the ring, allocating pending rows to each node up to its shard's capacity."""
    allocations, loads = [], [0] * len(capacities)
    n_assigned = n_pending = 0
    # Rows that overflow the last node wrap around for a second pass, which visits every shard.
    for shard, n_rows in [
        *zip(shards, rows_per_node),
        *((shard, 0) for shard in shards),
    ]:
        n_pending += n_rows
        if n_to_assign := min(n_pending, capacities[shard] - loads[shard]):
            allocations.append(_ShardAllocation(n_assigned, shard, loads[shard]))
            loads[shard] += n_to_assign
            n_assigned += n_to_assign
            n_pending -= n_to_assign
    return allocations


def _lookup_by_node(values: Sequence[int]) -> Column:
    return F.get(literal_array(values, "long"), "node")


def _with_ring_rank(
    df: DataFrame, rows_per_node: Sequence[int], rows_per_lane: int
) -> DataFrame:
    """Add a contiguous, zero-based ``rank``, ordered by ``node`` and then ``turn``."""
    n_buckets = _lookup_by_node(
        [math.ceil(n_rows / rows_per_lane) for n_rows in rows_per_node]
    )
    bucketed = df.withColumn("lane", F.floor(F.col("turn") * n_buckets))
    bucket_key = ["node", "lane"]
    node_offset = _lookup_by_node([0, *accumulate(rows_per_node)])
    bucket_offset = F.sum("count").over(
        Window.partitionBy("node").orderBy("lane")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (node_offset + bucket_offset).alias("first"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_key).orderBy("turn", "id")) - 1
    )
    with_offsets = lookup(
        bucketed, materialize(offsets, "lane-offsets"), bucket_key, "inner"
    )
    return with_offsets.withColumn("rank", F.col("first") + rank_in_bucket)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    id_column: str = "doc_id",
    key_column: str | None = None,
    virtual_nodes: int = 256,
    slack: float = 0.0,
    rows_per_lane: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, both zero-based and contiguous.

    The result is independent of input partitioning. Null keys and ids are treated as regular
    values, and ties on id are broken by row content. Duplicate rows each get a slot, texts of any
    length are passed through, and empty input returns an empty DataFrame. Rows with a unique id
    are shuffled once, and the output can be written directly with ``partitionBy("shard")``.

    Args:
        key_column: Column to hash onto the ring. Defaults to ``id_column``. Rows with the same key
            go to the same shard unless it reaches capacity.
        virtual_nodes: Number of virtual nodes per shard. Higher values reduce overflow.
        slack: Fraction by which a shard may exceed the mean row count. At 0, row counts differ by
            at most one. With higher values, fewer rows overflow to another node.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative."
        )
    positions, shards = zip(*build_hash_ring(n_shards, virtual_nodes))
    hashed = wrap_rows(
        df, id=id_column, point=F.xxhash64(column(key_column or id_column))
    )
    hashed = hashed.withColumn("node", count_below(positions, "point") % len(positions))

    # Collects at most one row per ring node, regardless of input size.
    counts = dict(hashed.groupBy("node").count().collect())
    rows_per_node = [counts.get(node, 0) for node in range(len(positions))]
    allocations = _allocate_rows(
        shards,
        rows_per_node,
        compute_shard_capacities(sum(rows_per_node), n_shards, slack),
    )

    hashed = with_tiebreak(hashed).withColumn(
        "turn", hash_to_unit_interval(identity_hash("turn"))
    )
    allocation_index = (
        count_below([alloc.first_rank for alloc in allocations], F.col("rank") + 1) - 1
    )
    allocated = _with_ring_rank(hashed, rows_per_node, rows_per_lane).withColumn(
        "grant", allocation_index
    )
    shard_ids = literal_array([alloc.shard for alloc in allocations], "int")
    slot_offsets = literal_array(
        [alloc.first_slot - alloc.first_rank for alloc in allocations], "long"
    )
    slot = F.col("rank") + F.get(slot_offsets, "grant")
    return unwrap_rows(allocated, shard=F.get(shard_ids, "grant"), slot=slot)
