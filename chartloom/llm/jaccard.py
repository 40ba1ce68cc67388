"""Exact Jaccard similarity on full shingle sets: per-tile matching and a lossless prefix filter."""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.llm.arrays import iter_chunk_slices, offsets_to_segment_ids
from chartloom.llm.minhash import compute_shingle_sets
from chartloom.llm.union_find import EDGE_SCHEMA, to_edge_batch, find_roots
from chartloom.operators.lookup import with_group_values
from chartloom.workspace import Store

_MATRIX_CELLS = 2**22
_TILES_PER_BATCH = 1000


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of every pair of different sets."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, frequencies = np.unique(np.concatenate(sets), False, True, True)
    is_shared = frequencies > 1
    mask = is_shared[element_ids]
    set_ids = set_ids[mask]
    element_ids = (np.cumsum(is_shared) - 1)[element_ids[mask]]

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_shared = np.count_nonzero(is_shared)
    block_width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_shared, block_width):
        in_block = element_ids // block_width == start // block_width
        incidence = np.zeros(
            (len(sets), min(block_width, n_shared - start)), np.float32
        )
        incidence[set_ids[in_block], element_ids[in_block] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def _find_tile_roots(sets: Sequence[np.ndarray], min_percent: int) -> np.ndarray:
    overlaps = intersection_sizes(sets)
    sizes = np.array([len(elements) for elements in sets])
    is_similar = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    return find_roots(len(sets), *np.nonzero(is_similar))


def link_similar_within_tiles(
    tiled: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Link similar texts within each tile, emitting at most one edge per text, not all pairs.

    Args:
        tiled: Rows with ``tile``, ``node`` and ``text``. A task holds one tile in memory at a time.
    """

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in iter_chunk_slices(batch["text"])
            ):
                hashes, offsets = compute_shingle_sets(sub_batch["text"], shingle_words)
                sets = (hashes[start:end] for start, end in pairwise(offsets.tolist()))
                yield from zip(
                    sub_batch["tile"].to_numpy(), sub_batch["node"].to_numpy(), sets
                )

    def iter_tile_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, tile in groupby(iter_shingle_sets(batches), key=itemgetter(0)):
            _, nodes, sets = zip(*tile)
            nodes = np.array(nodes)
            yield nodes, nodes[_find_tile_roots(sets, min_percent)]

    def build_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_edges in batched(iter_tile_edges(batches), _TILES_PER_BATCH):
            yield to_edge_batch(*map(np.concatenate, zip(*tile_edges)))

    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "node")
    return partitioned.mapInArrow(build_edge_batches, EDGE_SCHEMA)


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each text into one row per ``shingle``, keeping the other columns."""
    schema = texts.drop("text").withColumn("shingle", F.lit(None).cast("long")).schema

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in iter_chunk_slices(batch["text"])
            ):
                hashes, offsets = compute_shingle_sets(sub_batch["text"], shingle_words)
                parent_rows = sub_batch.drop_columns("text").take(
                    offsets_to_segment_ids(offsets)
                )
                yield parent_rows.append_column(
                    "shingle", pa.array(hashes.view(np.int64))
                )

    return texts.mapInArrow(explode, schema)


def assign_prefix_filter_cells(
    texts: DataFrame, shingle_words: int, min_percent: int, store: Store
) -> DataFrame:
    """Assign texts to cells so that any two similar texts in different components share a cell.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). With shingles sorted by ascending frequency, the overlap of two
    sets is bounded by the number of shingles remaining in each at their first shared shingle. Texts
    that merely have a passage in common therefore get no cell, no matter how many there are.

    Args:
        texts: Rows with ``node``, ``component``, ``n_shingles`` and ``text``.

    Returns:
        The same columns with ``cell`` in place of ``text``.
    """
    shingle_stats = with_group_values(
        store(_explode_shingles(texts, shingle_words), "shingles"),
        "shingle",
        n_holders=F.count("*"),
        lowest=F.min("component"),
        highest=F.max("component"),
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("n_holders"), "shingle"
    )
    n_remaining = F.col("n_left")
    size = F.col("n_shingles")
    prefixes = (
        shingle_stats.filter(F.col("lowest") != F.col("highest"))
        .withColumn("n_left", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * n_remaining >= min_percent * size)
        .select("node", "component", "n_shingles", "n_left", "shingle")
    )
    # Sets A and B with overlap n are similar if (100 + percent) * n >= percent * (|A| + |B|).
    scaled_size_bound = (100 + min_percent) * n_remaining - min_percent * size
    prefix_stats = with_group_values(
        store(prefixes, "prefixes"),
        "shingle",
        smallest=F.min(size),
        most=F.max(scaled_size_bound),
        cell=F.min("component"),
        highest=F.max("component"),
    )
    is_candidate = (
        (F.col("cell") != F.col("highest"))
        & (min_percent * F.col("smallest") <= scaled_size_bound)
        & (min_percent * size <= F.col("most"))
    )
    return (
        prefix_stats.filter(is_candidate)
        .select("node", "component", "n_shingles", "cell")
        .distinct()
    )
