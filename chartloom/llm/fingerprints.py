"""Context-triggered piecewise hashing: short fingerprints that stay similar when a text is edited.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing",
2006. A rolling hash of the last seven bytes triggers a chunk boundary wherever it takes a rare
value, so an edit only moves nearby boundaries. Each chunk adds one character to a signature.

Two rules prevent repetitive content from dominating a signature: a trigger too close to the
previous one is ignored, and a duplicate chunk adds no character. Signatures therefore stay short
while still covering every byte of the text.

The fingerprint format is ``block_size:signature:signature``. The block size is the mean distance
between triggers for the first signature. The second signature uses twice that block size.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column
from chartloom.llm.arrays import (
    GOLDEN_RATIO_64,
    prefix_sums,
    mix64,
    sliding_uint64,
    to_byte_buffer,
)

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# Start with the smallest block size that is expected to produce at most this many chunks.
TARGET_CHUNKS = 64
# A trigger only counts if it is at least block_size / CLOSENESS bytes after the previous one.
CLOSENESS = 4
# With fewer chunks than this, the block size is halved, unless that would produce too many.
MIN_CHUNKS = 16
# Without a common substring of this length, matches between signatures are treated as chance.
MIN_COMMON_RUN = 4

ALPHABET = f"{ascii_uppercase}{ascii_lowercase}{digits}+/"
# Hashing needs several 64-bit values per byte of text, and these should fit in the CPU cache.
SLICE_BYTES = 64 * 1024


def _iter_window_hashes(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, yield the hashes of the windows ending at each byte and their prefix sums."""
    overlap = np.zeros(WINDOW_BYTES - 1, np.uint8)
    for start in range(0, len(data), SLICE_BYTES):
        extended = np.concatenate([overlap, data[start : start + SLICE_BYTES]])
        hashes = mix64(
            (sliding_uint64(extended)[: -len(overlap)] << 8) + GOLDEN_RATIO_64
        )
        yield hashes, prefix_sums(hashes)
        overlap = extended[-len(overlap) :]


def _compute_signature(
    slices: Iterable[tuple[np.ndarray, np.ndarray]], block_size: int
) -> str:
    """Encode each distinct chunk as one character, derived from the sum of its window hashes."""
    unique_hashes = {}
    carry = np.zeros(1, np.uint64)
    last_trigger = 0
    for hashes, sums in slices:
        new_triggers = np.flatnonzero(hashes < 2**64 // block_size) + 1
        triggers = np.concatenate([[last_trigger], new_triggers])
        chunk_ends = triggers[1:][
            (triggers[1:] - triggers[:-1]) * CLOSENESS >= block_size
        ]
        boundary_sums = np.concatenate([-carry, sums[chunk_ends], sums[-1:]])
        chunk_hashes = boundary_sums[1:] - boundary_sums[:-1]
        unique_hashes.update(dict.fromkeys(chunk_hashes[:-1].tolist()))
        carry = chunk_hashes[-1:]
        last_trigger = triggers[-1] - len(hashes)
    if carry[0]:
        unique_hashes[int(carry[0])] = None
    return "".join(ALPHABET[chunk_hash % len(ALPHABET)] for chunk_hash in unique_hashes)


def _compute_fingerprint(data: np.ndarray) -> str:
    # Rehash a long text for each block size, since caching its hashes takes 16 times its size.
    cached_hashes = (
        list(_iter_window_hashes(data)) if len(data) <= SLICE_BYTES else None
    )

    def get_signature(block_size: int) -> str:
        return _compute_signature(
            cached_hashes or _iter_window_hashes(data), block_size
        )

    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(data):
        block_size *= 2
    fine = get_signature(block_size)
    coarse = get_signature(2 * block_size)
    while len(fine) < MIN_CHUNKS and block_size > MIN_BLOCK_SIZE:
        finer = get_signature(block_size // 2)
        if len(finer) > TARGET_CHUNKS * CLOSENESS:
            break
        block_size, fine, coarse = block_size // 2, finer, fine
    return f"{block_size}:{fine}:{coarse}"


def _compute_fingerprints(texts: pa.Array) -> Iterator[str]:
    data, offsets = to_byte_buffer(texts)
    return (
        _compute_fingerprint(data[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def edit_distance(left: str, right: str) -> int:
    """Return the minimum number of insertions and deletions to turn one signature into the other.

    Uses the bit-parallel longest common subsequence algorithm (Hyyrö, 2004).
    """
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matched = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matched) | (unmatched - matched)
    lcs_length = len(left) - (unmatched & full_mask).bit_count()
    return len(left) + len(right) - 2 * lcs_length


def _signature_similarity(left: str, right: str) -> float:
    starts = range(len(left) - MIN_COMMON_RUN + 1)
    if not any(left[start : start + MIN_COMMON_RUN] in right for start in starts):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _parse_fingerprint(text: str) -> dict[int, str]:
    block_size, fine, coarse = text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _compare_fingerprints(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    common_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in common_sizes
        ),
        default=0.0,
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a full text of any length. The result depends only on that text.

    A null text is treated as empty and has the fingerprint ``3::``.
    """

    @F.arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts), pa.string())

    return piecewise_hash(column(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Score the similarity of two fingerprints from 0 to 1, roughly the fraction of shared chunks.

    Identical fingerprints score 1. Otherwise their signatures are compared by edit distance at each
    common block size, and the score is 0 if there is none. Returns null if either input is null.
    """

    @F.arrow_udf("double")
    def compare_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_compare_fingerprints, left_batch.to_pylist(), right_batch.to_pylist()),
            pa.float64(),
        )

    return compare_fingerprints(column(left), column(right))
