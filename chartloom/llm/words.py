"""Vectorized tokenization and hashing of the words and lines in a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from chartloom.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    to_byte_buffer,
)

_LINE_FEED = 0x0A


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    A word is a run of characters other than ASCII whitespace. A null text has no words.

    Attributes:
        data, byte_bounds: The concatenated UTF-8 bytes, and each text's offsets into them.
        starts, ends: Each word's start and end offsets in ``data``.
        bounds: Each text's offsets into the word arrays.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        """Tokenize ``texts``. With ``fold_case``, word hashes ignore ASCII case."""
        self.data, self.byte_bounds = to_byte_buffer(texts)
        self._fold_case = fold_case
        in_word = np.concatenate([[False], ~is_space(self.data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rolling(self) -> RollingHash:
        """Rolling hash for word n-grams, ignoring the whitespace between words."""
        data = self.data
        if self._fold_case:
            data = data | (
                ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
            )
        return RollingHash(hash_spans(data, self.starts, self.ends))

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's word n-grams, and per-text offsets into them."""
        counts = np.maximum(np.diff(self.bounds) - n_words + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def line_bounds(self) -> np.ndarray:
        """Return the line offsets in ``data``. A line includes its trailing line feed, if any."""
        return np.union1d(np.flatnonzero(self.data == _LINE_FEED) + 1, self.byte_bounds)

    def line_hashes(self, line_bounds: np.ndarray) -> np.ndarray:
        """Hash the raw bytes of each line, excluding its trailing line feed."""
        starts, ends = line_bounds[:-1], line_bounds[1:]
        return hash_spans(self.data, starts, ends - (self.data[ends - 1] == _LINE_FEED))

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the number of code points before each byte offset in ``data``."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within any of the given word spans."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)
