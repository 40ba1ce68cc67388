"""Encode whole texts as token ids using a ``tokenizers`` file."""

import os
from array import array
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartloom.llm.arrays import to_binary_array, to_byte_buffer
from chartloom.llm.words import is_space

# Token ids are stored as little-endian unsigned 32-bit integers, the format training loaders read.
TOKEN_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache of fragments and their token ids. The size limit fits about a million words.
_TokenCache = dict[str, pa.Array]
_MAX_CACHE_BYTES = 40 * 1024**2
_MAX_CACHED_FRAGMENT_LENGTH = 64
_TEXTS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )
    ids = [
        array("I", encoding.ids).tobytes()
        for batch in batched(decoded, _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return pa.array(ids, pa.large_binary())


def _find_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries where the byte-level pre-tokenizer splits in any context."""
    is_whitespace = is_space(data)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # A two-byte UTF-8 character can only be whitespace if its lead byte is 0xC2.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    starts_visible = is_visible_ascii | is_lead_byte
    ends_visible = is_visible_ascii.copy()
    ends_visible[1:] |= is_lead_byte[:-1]

    is_start = np.zeros(len(data), dtype=bool)
    is_start[1:] = ends_visible[:-1] & is_whitespace[1:]
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[2:] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & starts_visible[2:]
    return is_start


def _can_encode_by_fragment(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            char.isspace() or char in ".,"
            for token in added_tokens
            for char in token.content
        )
    )


def _encode_fragments_cached(
    tokenizer: Tokenizer, cache: _TokenCache, fragments: pa.Array
) -> pa.Array:
    """Return token ids for distinct ``fragments``, encoding and caching those not in ``cache``."""
    empty = pa.array([], pa.large_binary())
    cached_fragments = cache.get("fragments", empty)
    cached_ids = cache.get("ids", empty)
    match_indices = pc.index_in(cached_fragments, fragments)
    hit_indices = match_indices.drop_null().to_numpy()
    is_new = np.ones(len(fragments), dtype=bool)
    is_new[hit_indices] = False

    new_fragments = fragments.filter(is_new)
    new_ids = _encode_each(tokenizer, new_fragments)
    if cached_fragments.nbytes + cached_ids.nbytes < _MAX_CACHE_BYTES:
        is_cacheable = pc.less_equal(
            pc.binary_length(new_fragments), _MAX_CACHED_FRAGMENT_LENGTH
        )
        cache["fragments"] = pa.concat_arrays(
            [cached_fragments, new_fragments.filter(is_cacheable)]
        )
        cache["ids"] = pa.concat_arrays([cached_ids, new_ids.filter(is_cacheable)])
    ids = pa.concat_arrays([cached_ids.filter(match_indices.is_valid()), new_ids])
    return ids.take(np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)])))


def _encode_by_fragment(
    tokenizer: Tokenizer, cache: _TokenCache, texts: pa.Array
) -> pa.Array:
    """Encode each distinct fragment once, which produces the same ids several times faster."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.append(_find_fragment_starts(data), True)
    is_boundary[text_offsets] = True
    fragment_offsets = np.flatnonzero(is_boundary)
    fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
    ids = _encode_fragments_cached(tokenizer, cache, fragments.dictionary).take(
        fragments.indices
    )
    all_ids, id_offsets = to_byte_buffer(ids)
    return to_binary_array(
        all_ids, id_offsets[np.searchsorted(fragment_offsets, text_offsets)]
    )


def make_text_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes texts as packed token id bytes.

    Null texts produce no tokens. No special tokens are added, and nothing is truncated or padded.
    The tokenizer file is only vocabulary-sized, so it is read on the driver and broadcast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_fragment = _can_encode_by_fragment(tokenizer)
    # Workers reuse their copy of a broadcast value, so the token cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(texts: pa.Array) -> pa.Array:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        worker_tokenizer, cache = broadcast_state.value
        if by_fragment:
            ids = _encode_by_fragment(worker_tokenizer, cache, texts)
        else:
            ids = _encode_each(
                worker_tokenizer, to_binary_array(*to_byte_buffer(texts))
            )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return ids

    return encode
