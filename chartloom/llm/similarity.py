"""Near-duplicate clustering with MinHash LSH, for both documents and paragraphs.

1. Texts with identical shingle sets are deduplicated into one *node*.
2. Nodes whose signatures match in a band share a *bucket*. Overlapping buckets are merged into a
   *cell*, so that each text is shuffled roughly once rather than once per band.
3. A cell within the size limit forms one *tile*. A task compares all its sets exactly and keeps
   only the edges that union-find needs. An oversized cell is split into overlapping tiles, which
   is enough to connect a near-duplicate cluster of any size.
4. If an oversized cell still contains multiple components, a lossless prefix filter prunes the
   texts that cannot connect any two of them and assigns the rest to new cells. There, every text
   outside the main component is compared with all the others, so no candidate pair is missed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.arrays import iter_chunk_slices, mix64, segment_sums
from chartloom.llm.jaccard import link_similar_within_tiles, assign_prefix_filter_cells
from chartloom.llm.minhash import (
    LshBanding,
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
    tune_bands,
)
from chartloom.llm.union_find import find_connected_components
from chartloom.operators.lookup import lookup, salted_lookup, with_group_values
from chartloom.operators.narrowing import split_by_keys
from chartloom.workspace import Store, materialize, scratch_tables

SKETCH_TYPE = (
    "struct<n_shingles: long, digest_high: long, digest_low: long, bands: array<long>>"
)

_SET_KEY = ["digest_high", "digest_low"]
# Step 4 shuffles a cell's texts once per tile filled by nodes outside its main component. Above
# this many tiles, step 3 is repeated first to merge more components.
_FEW_TILES = 4
_MAX_TILING_ROUNDS = 2
# Approximate minimum number of sets that fit in a tile, regardless of text length.
_MIN_TILE_SETS = 4
# Fixed overhead of a set in a tile, added to its shingle count.
_BASE_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search settings.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, in percent.
        recall: Minimum probability that a pair exactly at the threshold collides in a band. More
            similar pairs are more likely to collide.
        max_slots: Maximum signature length. Longer signatures allow fewer false positives.
        tile_sets: Approximate number of short texts per tile; long texts are weighted more.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.99999
    max_slots: int = 160
    tile_sets: int = 512

    def banding(self) -> LshBanding:
        """Return the LSH banding tuned for these settings."""
        return tune_bands(self.min_percent / 100, self.recall, self.max_slots)


def make_sketcher(similarity: SimilarityConfig) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that computes a ``SKETCH_TYPE`` struct for each text.

    A sketch holds the size and 128-bit digest of the text's shingle set, and its LSH band keys.
    """
    banding = similarity.banding()
    shingle_words = similarity.shingle_words

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, shingle_words)
        digests = [
            segment_sums(part, offsets).view(np.int64)
            for part in (hashes, mix64(hashes))
        ]
        band_keys = compute_band_keys(
            compute_signatures(hashes, offsets, banding.n_slots), banding
        )
        bands = pa.ListArray.from_arrays(
            np.arange(len(offsets)) * banding.n_bands, band_keys.ravel()
        )
        columns = [np.diff(offsets), *digests, bands]
        return pa.StructArray.from_arrays(columns, ["n_shingles", *_SET_KEY, "bands"])

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return sketch


def _assign_band_cells(sets: DataFrame, store: Store) -> DataFrame:
    """Assign nodes to cells so that every bucket with two or more nodes is contained in a cell.

    A bucket's pivot is its smallest node. Its cell is the smallest pivot among the buckets that
    contain that node.
    """
    buckets = sets.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    labelled = with_group_values(
        buckets, "bucket", pivot=F.min("node"), last=F.max("node")
    )
    colliding = labelled.filter(F.col("pivot") != F.col("last"))
    members = store(
        colliding.select("pivot", "node", "n_shingles").distinct(), "members"
    )
    min_pivots = members.groupBy("node").agg(F.min("pivot").alias("home"))
    with_min_pivot = salted_lookup(members, min_pivots, {"pivot": "node"})
    cells = with_min_pivot.select(
        F.coalesce("home", "pivot").alias("cell"), "node", "n_shingles"
    )
    return store(cells.distinct(), "cells")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def _tile_fraction(similarity: SimilarityConfig) -> Column:
    """Return the fraction of a tile's capacity that a shingle set uses."""
    fraction = (F.col("n_shingles") / _BASE_WEIGHT + 1) / similarity.tile_sets
    return F.least(fraction, F.lit(1 / _MIN_TILE_SETS))


def _assign_block(seed: int, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "cell", "node"), n_blocks)


def _build_overlapping_tiles(
    cells: DataFrame, oversized_cells: DataFrame, tile_fraction: Column
) -> DataFrame:
    """Build one ``tile`` per cell, splitting oversized cells into tiles that share some nodes."""
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    is_bridge = _assign_block(0, F.ceil(1 / (32 * tile_fraction))) == 0
    blocks = F.array(
        _assign_block(1, n_tiles), F.when(is_bridge, _assign_block(2, n_tiles))
    )
    with_blocks = lookup(cells, oversized_cells, ["cell"]).withColumn(
        "block", F.explode(F.array_distinct(F.array_compact(blocks)))
    )
    return with_blocks.select(F.xxhash64("cell", "block").alias("tile"), "node")


def _compute_cell_layouts(cells: DataFrame, tile_fraction: Column) -> DataFrame:
    """Find each multi-component cell's ``main`` component and the tile counts in and outside it."""
    loads = cells.groupBy("cell", "component").agg(F.sum(tile_fraction).alias("load"))
    layouts = loads.groupBy("cell").agg(
        F.max_by("component", "load").alias("main"),
        F.ceil(F.max("load")).alias("n_inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    return layouts.filter(F.col("n_outer") > 0)


def _covering_tiles(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles covering every node pair in a cell, except pairs within its main component."""
    # Blocks 0 to n_outer - 1 hold nodes outside the main component; the rest hold those inside it.
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    is_inner = F.col("component") == F.col("main")
    block = F.when(is_inner, n_outer + _assign_block(0, n_inner)).otherwise(
        _assign_block(0, n_outer)
    )
    n_paired_blocks = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    with_layout = lookup(cells, layouts, ["cell"], "inner")
    paired = with_layout.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile = F.xxhash64("cell", F.least(block, "other"), F.greatest(block, "other"))
    return paired.select(tile.alias("tile"), "node")


def _find_unresolved_nodes(
    cells: DataFrame, oversized_cells: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return each ``node`` and its ``component`` from oversized cells with multiple components."""
    members = store(
        _with_component(
            lookup(cells, oversized_cells, ["cell"], "left_semi"), components
        ),
        "crowds",
    )
    with_component_range = with_group_values(
        members, "cell", low=F.min("component"), high=F.max("component")
    )
    unresolved = with_component_range.filter(F.col("low") != F.col("high"))
    return unresolved.select("node", "component", "n_shingles").distinct()


def _cluster_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Cluster ``sets``, giving each non-root ``node`` its component's minimum as ``parent``."""
    jaccard_args = similarity.shingle_words, similarity.min_percent
    tile_fraction = _tile_fraction(similarity)
    cells, components = _assign_band_cells(sets, store), None
    candidate_texts, _ = split_by_keys(texts, cells.select("node"), store)
    texts = store(candidate_texts.join(cells, "node", "left_semi"), "candidates")

    def merge_components(tiles: DataFrame) -> DataFrame:
        edges = link_similar_within_tiles(
            tiles.join(texts.select("node", "text"), "node"), *jaccard_args
        )
        return find_connected_components(
            edges if components is None else edges.unionByName(components), store
        )

    for _ in range(_MAX_TILING_ROUNDS):
        tile_counts = cells.groupBy("cell").agg(
            F.ceil(F.sum(tile_fraction)).alias("n_tiles")
        )
        oversized_cells = store(tile_counts.filter(F.col("n_tiles") > 1), "crowded")
        components = merge_components(
            _build_overlapping_tiles(cells, oversized_cells, tile_fraction)
        )
        if oversized_cells.isEmpty():
            return components
        unresolved = _find_unresolved_nodes(cells, oversized_cells, components, store)
        texts = store(
            unresolved.join(texts.select("node", "text"), "node"), "unsettled"
        )
        if texts.isEmpty():
            return components
        cells = store(assign_prefix_filter_cells(texts, *jaccard_args, store), "cells")
        layouts = store(_compute_cell_layouts(cells, tile_fraction), "layouts")
        if layouts.filter(F.col("n_outer") > _FEW_TILES).isEmpty():
            break
    return (
        components
        if layouts.isEmpty()
        else merge_components(_covering_tiles(cells, layouts))
    )


def group_similar(
    units: DataFrame,
    order_by: Sequence[str],
    similarity: SimilarityConfig,
    keep: Store = materialize,
) -> DataFrame:
    """Group rows whose ``text`` is similar, directly or transitively.

    Every edge is verified on the full shingle sets, so a pair can only be missed if it collides in
    no band. Texts without words never match. Runs eagerly: intermediate tables are dropped, and
    only the result is persisted, using ``keep``.

    Args:
        units: Rows with a ``text`` and its ``sketch``, computed with ``make_sketcher``.

    Returns:
        For each row, the ``order_by`` columns, ``n_shingles``, and ``leader``: a struct of the
        ``order_by`` columns of the row that sorts first in its group.
    """
    sort_key = F.struct(*order_by)
    with scratch_tables(units.sparkSession, "similarity") as store:
        node = F.monotonically_increasing_id().alias("node")
        sketches = store(units.select(*order_by, "text", "sketch.*", node), "sketches")
        by_shingle_set = sketches.filter(F.col("n_shingles") > 0).groupBy(
            *_SET_KEY, "n_shingles"
        )
        sets = by_shingle_set.agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("place"),
            F.first("bands").alias("bands"),
        )
        sets = store(sets, "sets")
        components = _cluster_sets(
            sets, sketches.select("node", "text"), similarity, store
        )

        grouped = store(
            _with_component(sets.select(*_SET_KEY, "node", "place"), components),
            "grouped",
        )
        leaders = with_group_values(grouped, "component", leader=F.min("place"))
        rows = sketches.select(*order_by, "n_shingles", *_SET_KEY)
        with_leader = salted_lookup(rows, leaders.select(*_SET_KEY, "leader"), _SET_KEY)
        result = with_leader.select(
            *order_by, "n_shingles", F.coalesce("leader", sort_key).alias("leader")
        )
        return keep(result, "similar-groups")
