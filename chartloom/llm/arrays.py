"""NumPy steps that tasks apply to many texts at once.

Many short sequences are held as one flat array and its ``bounds``: sequence ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are several times as large as their text, so tasks take this much at a time.
CHUNK_BYTES = 512 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cover the texts by slices of about ``n_bytes``. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(np.cumsum(sizes) // n_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([0, *starts[1:], len(texts)]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their bounds. A null text has no bytes."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``: an Arrow view of the bytes between the bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which a run of equal keys begins."""
    changes = np.zeros(len(keys[0]), dtype=bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sum of the values before each place and before the end. Hashes wrap around."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=sums.dtype, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each sequence; 0 for an empty one."""
    return np.diff(prefix_sums(values)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, in which every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, the little-endian integer of it and the next seven. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, which are read eight at a time."""
    lengths = ends - starts
    n_limbs = (lengths + 7) >> 3
    limb_no = concat_ranges(np.zeros_like(starts), n_limbs)
    places = np.repeat(starts, n_limbs) + 8 * limb_no
    n_bytes = np.minimum(np.repeat(ends, n_limbs) - places, 8)
    limbs = sliding_uint64(data)[places] & _LOW_BYTE_MASKS[n_bytes]
    limbs += (8 * limb_no + n_bytes).view(np.uint64) * GOLDEN_RATIO_64
    return segment_sums(mix64(limbs), lengths_to_offsets(n_limbs))


class RollingHash:
    """Polynomial hashes of any windows over a sequence of hashes, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = prefix_sums(
            values * np.cumprod(np.full(len(values), GOLDEN_RATIO_64, np.uint64))
        )
        inverse = pow(GOLDEN_RATIO_64, -1, 2**64)
        self._to_origin = np.cumprod(np.full(len(values) + 1, inverse, np.uint64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The hashes of ``values[start:end]``, which don't depend on where a window lies."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._to_origin[starts])
