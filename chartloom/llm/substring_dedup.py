"""Deduplicate passages across a corpus while keeping the rest of each document.

Paragraphs get MinHash signatures, with LSH bands tuned for high recall. Candidate pairs are
verified by exact Jaccard similarity and clustered into connected components, and only the first
paragraph of each component is kept.

Paragraph similarity misses passages that are embedded in another paragraph or span parts of
several. ``find_repeated_runs`` detects exact duplicates of that kind, looking for their first
occurrence among the words that remain after paragraph deduplication.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import prevent_filter_pushdown
from chartloom.llm.arrays import to_binary_array
from chartloom.llm.repeated_runs import find_repeated_runs
from chartloom.llm.rows import (
    DOCUMENT_KEY,
    wrap_keyed_documents,
    select_keyed_texts,
    unwrap_rows,
)
from chartloom.llm.similarity import (
    SKETCH_TYPE,
    SimilarityConfig,
    group_similar,
    make_sketcher,
)
from chartloom.llm.spans import (
    SPAN_COLUMNS,
    Spans,
    remove_spans,
    map_to_spans,
    collect_spans_by_document,
)
from chartloom.llm.words import TokenizedTexts
from chartloom.operators.narrowing import sparse_left_join
from chartloom.workspace import Store, materialize, scratch_tables

# Names of the two detection steps, as reported in a removed span's ``found_by`` field.
SIMILAR_PARAGRAPH = "similar_paragraph"
REPEATED_RUN = "repeated_run"


@dataclass(frozen=True)
class PassageRule:
    """Criteria for treating a passage as a duplicate.

    Attributes:
        min_words: Minimum passage length. Shorter ones, such as headings and stock phrases, are kept.
        similarity: Near-duplicate settings for paragraphs. Signatures are shorter than for whole
            documents because each document has several paragraphs.
        within_paragraphs: Whether to also remove exact duplicates that are not whole paragraphs.
    """

    min_words: int = 50
    similarity: SimilarityConfig = SimilarityConfig(recall=0.999, max_slots=96)
    within_paragraphs: bool = True

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("A passage needs at least one word.")


def extract_paragraphs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the span, ``text`` and ``sketch`` of each paragraph of at least ``min_words`` words.

    A line of that length is its own paragraph. Consecutive shorter lines with no blank line between
    them are merged into one paragraph, as in a list or wrapped text.
    """
    min_words = rule.min_words
    sketch = make_sketcher(rule.similarity)

    def find_paragraphs(words: TokenizedTexts, _batch: pa.RecordBatch) -> Spans:
        line_bounds = words.line_bounds()
        n_words = np.diff(np.searchsorted(words.starts, line_bounds))
        is_standalone = (n_words >= min_words) | (n_words == 0)
        breaks = [
            words.byte_bounds,
            line_bounds[:-1][is_standalone],
            line_bounds[1:][is_standalone],
        ]
        byte_bounds = np.unique(np.concatenate(breaks))
        word_bounds = np.searchsorted(words.starts, byte_bounds)
        is_long = np.diff(word_bounds) >= min_words
        paragraphs = (
            to_binary_array(words.data, byte_bounds).filter(is_long).cast(pa.binary())
        )
        return Spans(
            word_bounds[:-1][is_long],
            word_bounds[1:][is_long],
            [paragraphs, sketch(paragraphs)],
        )

    return map_to_spans(texts, find_paragraphs, f"text binary, sketch {SKETCH_TYPE}")


def find_near_duplicate_paragraphs(
    texts: DataFrame, rule: PassageRule, result_store: Store = materialize
) -> DataFrame:
    """Return the span of every paragraph except the first (``leader``) of each component."""
    grouped = group_similar(
        extract_paragraphs(texts, rule), SPAN_COLUMNS, rule.similarity, result_store
    )
    return grouped.filter(F.struct(*SPAN_COLUMNS) != F.col("leader")).drop("n_shingles")


def _deduplicate_passages(
    docs: DataFrame, rule: PassageRule, id_column: str, text_column: str
) -> DataFrame:
    """Return the wrapped documents with their remaining ``text`` and ``removed`` spans."""
    texts = select_keyed_texts(docs, id_column, text_column).filter(
        F.col("id").isNotNull()
    )
    with scratch_tables(docs.sparkSession, "passages") as store:
        near_duplicates = find_near_duplicate_paragraphs(texts, rule, store)
        paragraph_spans = store(
            collect_spans_by_document(near_duplicates), "paragraph-cuts"
        )
        spans = paragraph_spans.withColumnRenamed("spans", SIMILAR_PARAGRAPH)
        if rule.within_paragraphs:
            run_spans = collect_spans_by_document(
                find_repeated_runs(texts, rule.min_words, paragraph_spans, store)
            )
            spans = spans.join(
                run_spans.withColumnRenamed("spans", REPEATED_RUN), DOCUMENT_KEY, "full"
            )
        spans_by_step = F.struct(*spans.drop(*DOCUMENT_KEY).columns).alias("spans")
        spans = materialize(
            spans.select(*DOCUMENT_KEY, spans_by_step), "repeated-passages"
        )

    # Texts with no spans to remove are not shuffled and never leave the JVM.
    text = F.col("row")[text_column]
    has_spans = F.col("spans").isNotNull()
    with_spans = sparse_left_join(
        wrap_keyed_documents(docs, id_column, text_column), spans, DOCUMENT_KEY
    )
    deduplicated = with_spans.withColumn(
        "cut",
        prevent_filter_pushdown(remove_spans(F.when(has_spans, text), F.col("spans"))),
    )
    remaining_text = F.when(has_spans, F.col("cut.text").cast("string")).otherwise(text)
    return deduplicated.select("row", remaining_text.alias("text"), "cut.removed")


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages from each text, keeping the first occurrence in the corpus.

    Occurrences are ordered by id and, for paragraphs, then by position. Non-paragraph runs repeated
    within one document are left to the quality rules. Texts are searched in full, however long.
    Every row is returned, even if all its text is removed. Null or empty texts and documents
    without an id are unchanged. Rows with the same id and text count as one document. Other
    columns are passed through unless their names collide with an output column. Empty input
    produces empty output.

    Returns:
        The documents with their remaining text, ``removed_words``, and ``removed_spans``. Each span
        has ``start`` and ``end`` in code points of the original text, ``n_words``, and
        ``found_by``, the step that detected it: ``similar_paragraph`` or ``repeated_run``.
    """
    n_removed = F.aggregate(
        "removed.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    output_columns = {
        text_column: F.col("text"),
        "removed_words": n_removed,
        "removed_spans": F.col("removed"),
    }
    return unwrap_rows(
        _deduplicate_passages(docs, rule, id_column, text_column), **output_columns
    )


def drop_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Like ``remove_repeated_passages``, but omit its added columns and drop emptied documents.

    Documents with no removed spans are unchanged. For the rest, ``length_column`` is set to the
    length of the remaining text in code points.
    """
    has_removals = F.size("removed") > 0
    deduplicated = _deduplicate_passages(docs, rule, id_column, text_column).filter(
        ~has_removals | F.col("text").rlike(r"\S")
    )
    output_columns = {text_column: F.col("text")}
    if length_column:
        original_length = F.col("row")[length_column]
        output_columns[length_column] = F.when(
            has_removals, F.length("text")
        ).otherwise(original_length)
    return unwrap_rows(deduplicated, **output_columns)
