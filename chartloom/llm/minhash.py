"""Word shingling, SuperMinHash signatures and LSH banding.

SuperMinHash (Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation", 2017) assigns each element a random permutation of the signature's slots. The
element's value for a slot is ``rank + a random fraction``, and each slot keeps the minimum. Since
an element's ranks are distinct, the minima are spread across elements more evenly than with
independent hashes, which lowers the variance.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    mix64,
)
from chartloom.llm.words import TokenizedTexts

MAX_SLOTS = 256
_RANK_SHIFT = 55
_EMPTY_SLOT = np.uint64(2**64 - 1)


class LshBanding(NamedTuple):
    """The LSH band layout of a signature. Two sets collide if all slots in any band match."""

    n_bands: int
    band_slots: int

    @property
    def n_slots(self) -> int:
        """The length of the signature."""
        return self.n_bands * self.band_slots

    def collision_chance(self, jaccard: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - jaccard**self.band_slots) ** self.n_bands


def tune_bands(threshold: float, recall: float, max_slots: int) -> LshBanding:
    """Return the widest (most selective) bands that achieve ``recall`` at the threshold."""
    for band_slots in range(min(max_slots, MAX_SLOTS), 0, -1):
        for n_bands in range(1, min(max_slots, MAX_SLOTS) // band_slots + 1):
            banding = LshBanding(n_bands, band_slots)
            if banding.collision_chance(threshold) >= recall:
                return banding
    raise ValueError(
        f"{max_slots} slots cannot find {recall:%} of the pairs at {threshold}."
    )


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text shorter than the shingle size ``n_words`` produces one
    shingle, and a text with no words produces none.
    """
    words = TokenizedTexts(texts, fold_case=True)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = words.rolling.of(
        starts, starts + np.repeat(np.minimum(lengths, n_words), counts)
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_starts(hashes, offsets_to_segment_ids(offsets))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute SuperMinHash signatures, one row per set.

    All elements are processed together, one rank at a time. A set stops early once all its slots
    are filled, since later ranks can only produce larger values.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    set_ids = offsets_to_segment_ids(offsets)
    active_sets = np.flatnonzero(np.diff(offsets))
    is_active = np.ones(len(signatures), dtype=bool)
    # Per-element Fisher-Yates permutations, stored as value XOR index to allow zero initialization.
    # They are allocated only for elements that are still active after the first rank.
    permutations = perm_offsets = None
    for rank in range(n_slots):
        hashes = mix64(elements + np.uint64((rank + 1) * GOLDEN_RATIO_64 % 2**64))
        swap_idx = ((hashes & 0xFFFFFFFF) * (n_slots - rank) >> 32).view(
            np.int64
        ) + rank
        slots = (
            swap_idx if rank == 0 else permutations[perm_offsets + swap_idx] ^ swap_idx
        )
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slots,
            hashes >> 32 | rank << _RANK_SHIFT,
        )

        is_active[active_sets] = still_active = (
            signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        )
        if not still_active.any():
            break
        if not still_active.all():
            active_sets = active_sets[still_active]
            mask = is_active[set_ids]
            elements = elements[mask]
            set_ids = set_ids[mask]
            swap_idx = swap_idx[mask]
            perm_offsets = perm_offsets[mask] if rank else None
        if rank == 0:
            perm_offsets = np.arange(len(elements)) * n_slots
            permutations = np.zeros(len(elements) * n_slots, np.uint8)
        permutations[perm_offsets + swap_idx] = (
            permutations[perm_offsets + rank] ^ rank ^ swap_idx
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, banding: LshBanding) -> np.ndarray:
    """Hash each band of each signature to a 64-bit key. Keys are independent across bands."""
    slot_hashes = mix64(
        signatures + np.arange(banding.n_slots, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return slot_hashes.reshape(-1, *banding).sum(axis=2).view(np.int64)
