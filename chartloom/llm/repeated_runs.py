"""Find runs of words duplicated from an earlier document, at any position within a paragraph.

This is equivalent to comparing every window of ``n_words``, but uses a tenth of the rows. A
window's *anchor* is the minimum hash of its half-length n-grams, so equal windows have equal
anchors (Schleimer et al., "Winnowing", 2003). Adjacent windows with the same anchor are merged into
an *anchored span*. If a whole span occurs in an earlier document, so do its windows. Individual
windows are compared only where different spans share an anchor, as at the ends of a copied passage.

Some words may already be marked for removal. A window containing any of them will not be retained,
so it cannot serve as the original for later documents. This guarantees that every word removed here
is retained elsewhere.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    prefix_sums,
)
from chartloom.llm.rows import DOCUMENT_KEY
from chartloom.llm.spans import (
    SPAN_COLUMNS,
    Spans,
    map_to_spans,
    collect_spans_by_document,
    spans_to_word_ranges,
)
from chartloom.llm.words import TokenizedTexts
from chartloom.operators.lookup import with_group_values
from chartloom.operators.narrowing import sparse_left_join, split_by_keys
from chartloom.workspace import Store


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, doubling the covered width per step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _count_removed_words(
    words: TokenizedTexts, batch: pa.RecordBatch, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Count the words in each window that fall within the spans marked for removal (``gone``)."""
    cumulative_removed = prefix_sums(
        words.covered(*spans_to_word_ranges(words, batch["gone"]))
    )
    return cumulative_removed[starts + n_words] - cumulative_removed[starts]


def _extract_anchored_spans(texts: DataFrame, n_words: int) -> DataFrame:
    """Return anchored spans with their ``anchor``, ``content`` hash and retained flag ``stays``."""
    anchor_size = (n_words + 1) // 2

    def find_spans(words: TokenizedTexts, batch: pa.RecordBatch) -> Spans:
        windows, bounds = words.windows(n_words)
        ngram_hashes = words.rolling.of(
            slice(0, -anchor_size), slice(anchor_size, None)
        )
        anchors = _sliding_minimum(ngram_hashes, n_words - anchor_size + 1)[windows]
        n_removed = _count_removed_words(words, batch, windows, n_words)
        is_retained = n_removed == 0
        has_remaining_words = n_removed < n_words
        first_idx = find_run_starts(
            anchors, offsets_to_segment_ids(bounds), is_retained, has_remaining_words
        )
        first_idx, last_idx = (
            idx[has_remaining_words[first_idx]]
            for idx in (first_idx, np.roll(first_idx, -1) - 1)
        )
        starts = windows[first_idx]
        ends = windows[last_idx] + n_words
        hashes = [anchors[first_idx], words.rolling.of(starts, ends)]
        return Spans(
            starts,
            ends,
            [*(values.view(np.int64) for values in hashes), is_retained[first_idx]],
        )

    return map_to_spans(texts, find_spans, "anchor long, content long, stays boolean")


def _extract_windows(texts: DataFrame, n_words: int) -> DataFrame:
    """Return each window in ``spans`` with its ``content`` hash and retained flag ``stays``."""

    def find_windows(words: TokenizedTexts, batch: pa.RecordBatch) -> Spans:
        span_starts, span_ends = spans_to_word_ranges(words, batch["spans"])
        starts = concat_ranges(span_starts, span_ends - span_starts - n_words + 1)
        content_hashes = words.rolling.of(starts, starts + n_words).view(np.int64)
        is_retained = _count_removed_words(words, batch, starts, n_words) == 0
        return Spans(starts, starts + n_words, [content_hashes, is_retained])

    return map_to_spans(texts, find_windows, "content long, stays boolean")


def _with_is_repeat(spans: DataFrame) -> DataFrame:
    first_retained_id = F.min(F.when(F.col("stays"), F.col("id")))
    annotated = with_group_values(spans, "content", holder=first_retained_id)
    return annotated.withColumn(
        "is_repeat", F.coalesce(F.col("id") > F.col("holder"), F.lit(False))
    )


def find_repeated_runs(
    texts: DataFrame, n_words: int, removed_spans: DataFrame, store: Store
) -> DataFrame:
    """Return spans covering exactly the ``n_words`` windows retained in a lower-id document.

    Words must match exactly, but the whitespace between them may differ.

    Args:
        removed_spans: Spans already marked for removal, from ``collect_spans_by_document``.
            Windows that lie entirely within them are not returned.
    """
    removed = removed_spans.withColumnRenamed("spans", "gone")
    marked = sparse_left_join(texts, removed, DOCUMENT_KEY, store)
    anchored = with_group_values(
        store(_extract_anchored_spans(marked, n_words), "stretches"),
        "anchor",
        lowest_id=F.min("id"),
        highest_id=F.max("id"),
        lowest=F.min("content"),
        highest=F.max("content"),
    )
    candidates = anchored.filter(F.col("lowest_id") != F.col("highest_id")).select(
        *SPAN_COLUMNS,
        "content",
        "stays",
        (F.col("lowest") != F.col("highest")).alias("has_variants")
    )
    flagged = _with_is_repeat(store(candidates, "shared-stretches"))
    flagged = store(
        flagged.select(*SPAN_COLUMNS, "has_variants", "is_repeat"), "judged-stretches"
    )

    unresolved = flagged.filter(F.col("has_variants") & ~F.col("is_repeat"))
    unresolved_by_doc = store(collect_spans_by_document(unresolved), "undecided")
    unresolved_texts, _ = split_by_keys(
        texts, unresolved_by_doc.select(*DOCUMENT_KEY), store
    )
    unresolved_texts = unresolved_texts.join(unresolved_by_doc, DOCUMENT_KEY).join(
        removed, DOCUMENT_KEY, "left"
    )
    windows = _with_is_repeat(
        store(_extract_windows(unresolved_texts, n_words), "windows")
    )
    return (
        flagged.filter("is_repeat")
        .select(*SPAN_COLUMNS)
        .union(windows.filter("is_repeat").select(*SPAN_COLUMNS))
    )
