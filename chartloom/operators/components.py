"""Connected components of rows that are linked, directly or transitively, by shared values.

Components are found by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The number of edges never grows, and a chain of length
n converges in about log(n) iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.lookup import lookup, measure_bytes
from chartloom.operators.profiling import cells
from chartloom.workspace import IterationCheckpoint, Store, materialize


def shared_value_edges(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Link each row (``node``) to the smallest ID (``parent``) that shares a value with it.

    A value shared by n rows produces n - 1 edges rather than all pairs. Values only match within
    the same column, and null or blank values are ignored.
    """
    join_keys = ["column_name", "entry_text"]
    unpivoted = cells(df, columns, keep=[id_column]).filter(F.trim("entry_text") != "")
    shared_values = (
        unpivoted.groupBy(*join_keys)
        .agg(F.min(id_column).alias("parent"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    joined = lookup(
        unpivoted, materialize(shared_values, "shared-values"), join_keys, "inner"
    )
    edges = joined.select(F.col(id_column).alias("node"), "parent")
    return edges.filter(F.col("node") != F.col("parent"))


def _with_min_parent(
    edges: DataFrame, join_key: str, checkpoint: DataFrame, n_bytes: int
) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return lookup(
        edges,
        min_parents,
        {join_key: "node"},
        dimension_bytes=n_bytes,
        fact_keys=checkpoint.select(join_key),
    )


def _contract_edges(edges: DataFrame, n_bytes: int) -> DataFrame:
    """Apply a large-star step followed by a small-star step."""
    large_star_edges = _with_min_parent(edges, "parent", edges, n_bytes).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )
    node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = _with_min_parent(large_star_edges, "node", edges, n_bytes)
    return joined.select(node.alias("node"), F.col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id").groupBy("id")
    degrees = endpoints.agg(
        F.bool_or(F.col("role") == "node").alias("is_node"), F.count("*").alias("n")
    )
    return degrees.filter(F.col("is_node") & (F.col("n") > 1)).isEmpty()


def connected_components(edges: DataFrame, store: Store | None = None) -> DataFrame:
    """Map each ``node`` to its root, the smallest ID in its component. Roots get no row.

    Every edge must point from a ``node`` to a smaller ``parent``. Each iteration is checkpointed
    with ``store``, which by default replaces the previous iteration's table.
    """
    store = store or IterationCheckpoint().replace
    edges = store(edges, "edges")
    while not _is_star_forest(edges):
        edges = store(_contract_edges(edges, measure_bytes(edges)), "edges")
    return edges


def assign_group_ids(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each ID with ``group_id`` (the smallest ID in its component) and ``group_size``."""
    components = connected_components(shared_value_edges(df, id_column, columns))
    ids = df.select(id_column)
    assignments = ids.join(
        components, F.col(id_column) == F.col("node"), "left"
    ).select(id_column, F.coalesce("parent", id_column).alias("group_id"))
    sizes = components.groupBy("parent").agg((F.count("*") + 1).alias("group_size"))
    result = lookup(
        assignments,
        sizes,
        {"group_id": "parent"},
        fact_keys=components.select("parent"),
    )
    return result.fillna({"group_size": 1})
