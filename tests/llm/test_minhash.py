import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from chartloom.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64
from chartloom.llm.jaccard import intersection_sizes
from chartloom.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
    tune_bands,
)
from chartloom.llm.union_find import find_roots
from tests.llm.texts import edge_case_text_lists, shingles


def random_elements(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
    signature = [2**64 - 1] * n_slots
    for element in elements:
        hashes = mix64(
            element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).tolist()
        slots = list(range(n_slots))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value % 2**32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 55 | hash_value >> 32
            )
    return signature


def signature_pairs(n_pairs: int, n_shared: int, n_own: int, n_slots: int):
    elements = random_elements(1, n_pairs, n_shared + 2 * n_own)
    offsets = lengths_to_offsets([n_shared + n_own] * n_pairs)
    sides = elements[:, n_own:], elements[:, :-n_own]
    return (compute_signatures(side.ravel(), offsets, n_slots) for side in sides)


def test_signatures_with_early_stopping_match_reference():
    sets = [random_elements(size, size) for size in (1, 0, 2, 7, 40, 900, 3)]
    actual = compute_signatures(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), 32
    )
    assert actual.tolist() == [reference_signature(elements, 32) for elements in sets]


def test_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    left, right = signature_pairs(3000, n_shared=20, n_own=10, n_slots=128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)


@pytest.mark.parametrize("n_own", [1, 30])
def test_tuned_bands_reach_target_recall_at_threshold(n_own):
    banding = tune_bands(0.8, 0.999, 96)
    assert banding.n_slots <= 96 and banding.collision_chance(0.2) < 0.01
    left, right = signature_pairs(5000, 8 * n_own, n_own, banding.n_slots)
    has_collision = (
        compute_band_keys(left, banding) == compute_band_keys(right, banding)
    ).any(axis=1)
    assert has_collision.mean() >= 0.998


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot find"):
        tune_bands(0.1, 0.999, 8)


@settings(deadline=None)
@given(edge_case_text_lists.filter(bool))
def test_shingle_set_and_intersection_sizes_are_exact(texts):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), 3)
    expected = [shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    sizes = intersection_sizes(np.split(hashes, offsets[1:-1]))
    for (i, j), size in np.ndenumerate(sizes):
        assert i == j or size == len(expected[i] & expected[j])


def test_union_find_merges_shuffled_chains():
    nodes = np.array(random.Random(0).sample(range(3000), 3000)).reshape(3, -1)
    roots = find_roots(3001, nodes[:, 1:].ravel(), nodes[:, :-1].ravel())
    assert (roots[nodes] == nodes.min(axis=1, keepdims=True)).all() and roots[
        3000
    ] == 3000
