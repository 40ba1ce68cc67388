"""Convert training windows to input ids and labels that fit the token budget.

Windows contain whole turns, so a very long turn produces a window that a trainer would truncate,
dropping the end of the response from training. This module splits such windows into slices. Each
continuation slice repeats the system turn, the long turn's header and the immediately preceding
tokens, all excluded from the loss.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chartloom.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    offsets_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
)
from chartloom.llm.chat_windows import WindowBudget
from chartloom.llm.tokens import TOKEN_BYTES

# The label that cross-entropy losses ignore by convention.
IGNORE_INDEX = -100

_WINDOW_KEY = ["conv_id", "part", "window_no"]
_EXAMPLE_SCHEMA = "slice_no int, input_ids array<int>, labels array<int>"


def _build_labels(
    token_ids: np.ndarray, offsets: np.ndarray, loss_spans: pa.ListArray
) -> np.ndarray:
    window_starts = np.repeat(
        offsets[:-1], loss_spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in loss_spans.flatten().flatten())
    labels = np.full_like(token_ids, IGNORE_INDEX)
    loss_indices = concat_ranges(window_starts + starts, ends - starts)
    labels[loss_indices] = token_ids[loss_indices]
    return labels


def _build_example_arrays(
    windows: pa.RecordBatch, budget: WindowBudget
) -> list[pa.Array]:
    data, byte_offsets = to_byte_buffer(windows["token_ids"])
    token_ids = data.view("<i4")
    offsets = byte_offsets // TOKEN_BYTES
    n_tokens = np.diff(offsets)
    max_tokens = budget.max_tokens
    n_prefix = windows["n_lead_tokens"].fill_null(0).to_numpy()
    n_prefix = np.where(n_prefix <= max_tokens // 2, n_prefix, 0)
    n_history = min(budget.history_tokens, max_tokens // 4)
    n_new = max_tokens - n_prefix - n_history

    n_slices = 1 + (np.maximum(n_tokens - max_tokens, 0) + n_new - 1) // n_new
    window_idx = offsets_to_segment_ids(lengths_to_offsets(n_slices))
    slice_no = concat_ranges(np.zeros_like(n_slices), n_slices)
    ends = max_tokens + slice_no * n_new[window_idx]
    is_continuation = slice_no > 0
    first_new = (ends - n_new[window_idx]) * is_continuation
    # Each slice concatenates three ranges of its window: the prefix, history and new tokens.
    starts = np.stack(
        [0 * first_new, first_new - n_history * is_continuation, first_new], axis=1
    )
    stops = np.stack(
        [
            n_prefix[window_idx] * is_continuation,
            first_new,
            ends.clip(0, n_tokens[window_idx]),
        ],
        axis=1,
    )
    lengths = (stops - starts).ravel()
    indices = concat_ranges((offsets[window_idx, None] + starts).ravel(), lengths)
    is_new = np.repeat(np.tile([False, False, True], len(window_idx)), lengths)

    labels = np.where(
        is_new,
        _build_labels(token_ids, offsets, windows["loss_token_spans"])[indices],
        IGNORE_INDEX,
    )
    example_offsets = pa.array(lengths_to_offsets(lengths)[::3], pa.int32())
    return [
        *windows.select(_WINDOW_KEY).take(window_idx).columns,
        pa.array(slice_no, pa.int32()),
        *(
            pa.ListArray.from_arrays(example_offsets, values)
            for values in (token_ids[indices], labels)
        ),
    ]


def build_training_examples(
    windows_df: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Split the output of ``explode_windows`` into examples of at most ``budget.max_tokens``.

    A window that fits becomes one example. For longer windows, each continuation slice repeats
    the prefix (``n_lead_tokens``) unless it exceeds half the budget, plus history of up to a
    quarter of the budget. Every token in a loss span is used as a label exactly once.

    Duplicate rows produce duplicate examples, and null token ids produce an empty example. Other
    columns are ignored, no shuffle is performed, and empty input produces empty output.

    Returns:
        A DataFrame with ``conv_id``, ``part``, ``window_no``, a zero-based ``slice_no``, and
        equal-length ``input_ids`` and ``labels``. Each label is either the input id at the same
        position or ``IGNORE_INDEX``.
    """
    schema = StructType(
        [*windows_df.select(*_WINDOW_KEY).schema, *StructType.fromDDL(_EXAMPLE_SCHEMA)]
    )

    def split_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["token_ids"]):
                yield pa.record_batch(
                    _build_example_arrays(batch[chunk], budget), names=schema.names
                )

    input_df = windows_df.select(
        *_WINDOW_KEY, "token_ids", "n_lead_tokens", "loss_token_spans"
    )
    return input_df.mapInArrow(split_windows, schema)
