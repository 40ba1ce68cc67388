"""Extract, aggregate and remove word spans in documents.

A span is a document key plus a zero-based, half-open range from ``first_word`` to ``end_word``.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

from chartloom.llm.arrays import (
    to_binary_array,
    iter_chunk_slices,
    offsets_to_segment_ids,
    find_run_starts,
    prefix_sums,
)
from chartloom.llm.rows import DOCUMENT_KEY
from chartloom.llm.words import TokenizedTexts

SPAN_COLUMNS = [*DOCUMENT_KEY, "first_word", "end_word"]

_REMOVED_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "n_words": pa.int64(),
        "found_by": pa.string(),
    }
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "removed": pa.list_(_REMOVED_SPAN_TYPE)}
)


class Spans(NamedTuple):
    """Spans as word indices into a ``TokenizedTexts`` batch, with extra per-span columns."""

    starts: np.ndarray
    ends: np.ndarray
    columns: Sequence[np.ndarray | pa.Array]


def map_to_spans(
    texts: DataFrame,
    span_finder: Callable[[TokenizedTexts, pa.RecordBatch], Spans],
    extra_columns_ddl: str,
) -> DataFrame:
    """Tokenize the ``text`` column and return one row per span found by ``span_finder``."""
    span_fields = StructType.fromDDL(
        f"first_word int, end_word int, {extra_columns_ddl}"
    )
    schema = StructType([*texts.select(*DOCUMENT_KEY).schema, *span_fields])

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in iter_chunk_slices(batch["text"])
            ):
                words = TokenizedTexts(sub_batch["text"])
                starts, ends, extra_columns = span_finder(words, sub_batch)
                row_ids = np.searchsorted(words.bounds, starts, side="right") - 1
                relative_bounds = [
                    (bound - words.bounds[row_ids]).astype(np.int32)
                    for bound in (starts, ends)
                ]
                keys = sub_batch.select(DOCUMENT_KEY).take(row_ids).columns
                yield pa.record_batch(
                    [*keys, *relative_bounds, *extra_columns], names=schema.names
                )

    return texts.mapInArrow(find_spans, schema)


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct ``spans`` into an array, bounded by its word count."""
    distinct_spans = F.collect_set(F.struct("first_word", "end_word")).alias("spans")
    return spans.groupBy(*DOCUMENT_KEY).agg(distinct_spans)


def spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's ``spans`` to batch-wide start and end word indices."""
    text_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = spans.flatten().flatten()
    return text_offsets + starts.to_numpy(), text_offsets + ends.to_numpy()


def _find_marked_runs(
    labels: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each run of equal nonzero labels within a text."""
    run_starts = find_run_starts(labels, text_ids)
    is_marked = labels[run_starts] != 0
    return run_starts[is_marked], np.append(run_starts, len(labels))[1:][is_marked] - 1


def _build_removed_spans(
    words: TokenizedTexts, step_ids: np.ndarray, step_names: pa.Array
) -> pa.Array:
    text_ids = offsets_to_segment_ids(words.bounds)
    first_words, last_words = _find_marked_runs(step_ids, text_ids)
    text_offsets = words.characters_before(words.byte_bounds)[text_ids[first_words]]
    span_byte_bounds = words.starts[first_words], words.ends[last_words]
    columns = [
        words.characters_before(bound) - text_offsets for bound in span_byte_bounds
    ]
    columns += [
        last_words + 1 - first_words,
        step_names.take(step_ids[first_words] - 1),
    ]
    removed = pa.StructArray.from_arrays(columns, type=_REMOVED_SPAN_TYPE)
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), removed)


def _remove_spans_from_chunk(
    texts: pa.Array, spans_by_step: pa.StructArray
) -> pa.Array:
    words = TokenizedTexts(texts)
    step_names = [field.name for field in spans_by_step.type]
    covered = [
        words.covered(*spans_to_word_ranges(words, spans))
        for spans in spans_by_step.flatten()
    ]
    step_ids = np.select(covered, range(1, len(step_names) + 1))
    text_ids = offsets_to_segment_ids(words.bounds)
    first_words, last_words = _find_marked_runs(step_ids > 0, text_ids)
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    row_ids = text_ids[first_words]

    # Also remove the whitespace on the side with fewer newlines, or the inner side at a text edge.
    prev_ends = words.ends[first_words - 1]
    next_starts = words.starts.take(last_words + 1, mode="wrap")
    line_numbers = np.searchsorted(
        words.line_bounds(), [prev_ends, starts, ends, next_starts], side="right"
    )
    has_prev = first_words > words.bounds[row_ids]
    has_next = last_words + 1 < words.bounds[row_ids + 1]
    fewer_newlines_before = (
        line_numbers[1] - line_numbers[0] < line_numbers[3] - line_numbers[2]
    )
    trim_before = has_prev & (fewer_newlines_before | ~has_next)
    removal_starts = np.where(trim_before, prev_ends, starts)
    removal_ends = np.where(has_next & ~trim_before, next_starts, ends)

    boundaries = np.concatenate(
        [
            [0],
            np.stack([removal_starts, removal_ends], axis=1).ravel(),
            [len(words.data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(first_words, words.bounds)
    output_offsets = (
        words.byte_bounds - prefix_sums(removal_ends - removal_starts)[span_offsets]
    )
    columns = [
        to_binary_array(words.data[keep_mask], output_offsets).cast(pa.binary()),
        _build_removed_spans(words, step_ids, pa.array(step_names)),
    ]
    return pa.StructArray.from_arrays(columns, type=_REMOVAL_RESULT_TYPE)


def remove_spans(text: Column, spans_by_step: Column) -> Column:
    """Remove spans, returning a struct of the remaining ``text`` as bytes and the ``removed`` spans.

    ``spans_by_step`` is a struct with one array of spans per detection step. Each word is attributed
    to the first step that covers it (``found_by``), and consecutive words from the same step form
    one removed span, with ``start`` and ``end`` in code points of the original text and ``n_words``.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_from_chunk(texts[chunk], all_spans[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return remove_spans_udf(text, spans_by_step)
