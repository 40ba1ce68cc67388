"""Split texts into candidate fragments that may contain a frequent phrase.

A phrase cannot be more frequent than any of its subphrases, so a first pass counts all n-grams of
up to three words in a table of hashed counters (Park, Chen and Yu, "An effective hash-based
algorithm for mining association rules", 1995). An n-gram whose counter is below the minimum count
is guaranteed to be rare, so windows containing it can be pruned. Hash collisions only add false
positives and do not affect the final counts.

The counters stay distributed across tasks. Only the *sieve*, a bitmap with one bit per counter, is
broadcast. If it would exceed the broadcast limit, each bit covers several counters and is set when
any of them reaches the minimum count. The sieve therefore only needs capacity for the distinct
frequent n-grams, not for all the rare ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import total
from chartloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
    hash_spans,
    to_byte_buffer,
)
from chartloom.llm.words import TokenizedTexts
from chartloom.operators.lookup import broadcast_limit

# Characters that end a text segment. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)

_SIEVE_NGRAM_SIZES = (1, 2, 3)
# Approximate bytes of prose per n-gram, counting all of the sizes above.
_BYTES_PER_NGRAM = 2.5
# Target counter value from rare n-grams alone, as a fraction of the minimum count.
_TARGET_LOAD = 0.25
# Bits per sieve block. Each block's counters are aggregated by a single task.
_BLOCK_BITS = 2**16
# Maximum counters per bit. At this depth, one block's counters take 128 MiB.
_MAX_DEPTH = 256
_NGRAMS_PER_FLUSH = 4_000_000
# Maximum window starts per fragment, which bounds fragment length for any input.
_MAX_STARTS = 32


class _SegmentedWords:
    """The ASCII-lowercased words of a batch's ``text``, with the end of each word's segment."""

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = to_byte_buffer(batch["text"])
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        self.words = TokenizedTexts(to_binary_array(normalized, bounds))
        self.places = np.arange(len(self.words))
        segment_bounds = np.searchsorted(self.words.starts, self.words.line_bounds())
        self.piece_ends = np.repeat(segment_bounds[1:], np.diff(segment_bounds))
        lang_bytes, lang_bounds = to_byte_buffer(batch["lang"])
        lang_hashes = hash_spans(lang_bytes, lang_bounds[:-1], lang_bounds[1:])
        self._languages = np.repeat(lang_hashes, np.diff(self.words.bounds))

    def runs(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of size ``n_words`` within a segment."""
        starts = np.flatnonzero(self.places + n_words <= self.piece_ends)
        return (
            starts,
            self.words.rolling.of(starts, starts + n_words) + self._languages[starts],
        )


def _hash_to_bit_index(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 32) * n_bits >> 32


def _index_type(size: int) -> np.dtype:
    return np.min_scalar_type(size - 1)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


@dataclass(frozen=True)
class _DistributedCounters:
    """Map and reduce steps for a counter table that is partitioned across tasks.

    Attributes:
        depth: Number of counters per sieve bit. Must be a power of two.
    """

    n_blocks: int
    depth: int
    min_count: int

    @property
    def per_block(self) -> int:
        return _BLOCK_BITS * self.depth

    def hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the counter indices that the texts' n-grams hash to, grouped by ``block``."""
        pending = []
        for batch in _chunk_batches(batches):
            segments = _SegmentedWords(batch)
            pending += [
                self._counter_of(segments.runs(size)[1]) for size in _SIEVE_NGRAM_SIZES
            ]
            if sum(map(len, pending)) >= _NGRAMS_PER_FLUSH:
                yield self._by_block(pending)
                pending = []
        if pending:
            yield self._by_block(pending)

    def full(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce ``hits``, sorted by block, to bitmaps of where a counter reaches ``min_count``."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["hits"])
        )
        for block, block_rows in groupby(rows, itemgetter(0)):
            counts = np.zeros(self.per_block, np.int64)
            for _, hits in block_rows:
                np.add.at(
                    counts, np.frombuffer(hits.as_buffer(), _index_type(len(counts))), 1
                )
            is_set = (
                (counts >= self.min_count).reshape(_BLOCK_BITS, self.depth).any(axis=1)
            )
            bits = np.packbits(is_set, bitorder="little")
            yield pa.record_batch({"block": [block], "bits": [bits.tobytes()]})

    def _counter_of(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = _hash_to_bit_index(hashes, self.n_blocks * _BLOCK_BITS)
        counters = bit_indices * self.depth + (hashes & (self.depth - 1))
        return counters.astype(
            np.uint32 if self.n_blocks * self.per_block <= 2**32 else np.uint64
        )

    def _by_block(self, pending: list[np.ndarray]) -> pa.RecordBatch:
        hits = np.sort(np.concatenate(pending))
        # Hits beyond min_count cannot change the result, so drop them to limit skew from hot words.
        is_needed = np.ones(len(hits), dtype=bool)
        is_needed[self.min_count :] = hits[self.min_count :] != hits[: -self.min_count]
        hits = hits[is_needed]
        blocks = hits // self.per_block
        block_starts = find_run_starts(blocks)
        local_indices = (hits & (self.per_block - 1)).astype(
            _index_type(self.per_block)
        )
        packed = to_binary_array(
            local_indices, local_indices.itemsize * np.append(block_starts, len(hits))
        )
        columns = {
            "block": blocks[block_starts].astype(np.int64),
            "hits": packed.cast(pa.binary()),
        }
        return pa.record_batch(columns)


def build_sieve(texts: DataFrame, min_count: int) -> np.ndarray | None:
    """Build a bitmap in which an unset bit means that every n-gram hashing to it is rare.

    The bitmap grows with the input up to ``spark.chartloom.broadcastBytes``. Beyond that, the
    number of counters per bit grows instead. Returns None if rare n-grams alone would saturate the
    largest allowed counter table.
    """
    n_ngrams = texts.agg(total(F.octet_length("text"))).first()[0] / _BYTES_PER_NGRAM
    target_blocks = math.ceil(n_ngrams / (min_count * _TARGET_LOAD) / _BLOCK_BITS)
    n_blocks = min(
        target_blocks,
        min(8 * broadcast_limit(texts.sparkSession), 2**32) // _BLOCK_BITS,
    )
    if n_ngrams >= min_count * n_blocks * _BLOCK_BITS * _MAX_DEPTH:
        return None
    depth = min(2 ** math.ceil(math.log2(target_blocks / n_blocks)), _MAX_DEPTH)
    counters = _DistributedCounters(n_blocks, depth, min_count)

    hits = texts.mapInArrow(counters.hits, "block long, hits binary")
    by_block = hits.repartition("block").sortWithinPartitions("block")
    sieve = np.zeros((counters.n_blocks, _BLOCK_BITS // 8), np.uint8)
    for block, bits in by_block.mapInArrow(
        counters.full, "block long, bits binary"
    ).collect():
        sieve[block] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def _reach(segments: _SegmentedWords, sieve: np.ndarray | None) -> np.ndarray:
    """Return, for each word, the maximum end index of a frequent phrase starting at that word."""
    max_ends = segments.piece_ends.copy()
    if sieve is None:
        return max_ends
    for size in reversed(_SIEVE_NGRAM_SIZES):
        starts, hashes = segments.runs(size)
        bit_indices = _hash_to_bit_index(hashes, 8 * len(sieve)).astype(np.uint32)
        rare_starts = starts[sieve[bit_indices >> 3] >> (bit_indices & 7) & 1 == 0]
        max_ends[rare_starts] = rare_starts + size - 1
    return np.minimum.accumulate(max_ends[::-1])[::-1]


def _extract_fragments(
    batch: pa.RecordBatch, sieve: np.ndarray | None, max_words: int
) -> pa.RecordBatch:
    segments = _SegmentedWords(batch)
    words = segments.words
    max_ends = _reach(segments, sieve)
    run_starts = find_run_starts(max_ends, max_ends == segments.places)
    offset_in_run = segments.places - np.repeat(
        run_starts, np.diff(run_starts, append=len(words))
    )
    starts = np.flatnonzero(offset_in_run % _MAX_STARTS == 0)
    n_starts = np.diff(starts, append=len(words))
    ends = np.minimum(max_ends[starts], starts + n_starts + max_words - 1)
    n_bytes = np.where(ends > starts, words.ends[ends - 1] - words.starts[starts], 0)
    content = to_binary_array(
        words.data[concat_ranges(words.starts[starts], n_bytes)],
        lengths_to_offsets(n_bytes),
    )
    fragments = pa.table(
        {
            "lang": batch["lang"].take(
                np.searchsorted(words.bounds, starts, side="right") - 1
            ),
            "fragment": content.cast(pa.binary()),
            "n_starts": n_starts,
        }
    )
    counts = fragments.group_by(fragments.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = [values.combine_chunks() for values in counts.columns]
    return pa.record_batch(columns, names=[*fragments.column_names, "n"])


def count_fragments(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return each distinct ``fragment`` of ``text`` per ``lang``, with its occurrence count ``n``.

    Every input word is among the first ``n_starts`` words of exactly one fragment. That fragment
    contains all phrases of up to ``max_words`` words that start at the word and occur at least
    ``min_count`` times. A word that is itself rare may be returned as an empty fragment.
    """
    sieve = texts.sparkSession.sparkContext.broadcast(build_sieve(texts, min_count))

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_fragments(batch, sieve.value, max_words)
            for batch in _chunk_batches(batches)
        )

    fragments = texts.mapInArrow(
        split_texts, "lang string, fragment binary, n_starts long, n long"
    )
    fragment = F.col("fragment").cast("string").alias("fragment")
    return fragments.groupBy(fragment, "lang", "n_starts").agg(F.sum("n").alias("n"))
