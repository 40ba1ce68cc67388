"""Quality filters based on repetition within a document.

Each word n-gram gets a rolling hash, and equal hashes within a document identify duplicate n-grams.
The rules limit the fraction of characters covered by duplicate n-grams and lines. Documents are
evaluated independently in a single scan, with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import prevent_filter_pushdown, zero_if_null
from chartloom.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunk_slices,
    offsets_to_segment_ids,
    segment_sums,
)
from chartloom.llm.rows import unwrap_rows, wrap_rows
from chartloom.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al., "Scaling Language
# Models: Methods, Analysis & Insights from Training Gopher", 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. All thresholds are inclusive.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in trigrams that occur more than once.
        max_line_coverage: Maximum fraction of characters in lines that duplicate an earlier line.
        max_ngram_coverage: The equivalent threshold for duplicate n-grams, keyed by n.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def _flag_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of hashes duplicated in a text: all occurrences, and all but the first."""
    keys = hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
    _, first_indices, inverse, counts = np.unique(keys, True, True, True)
    is_duplicate = np.ones(len(keys), dtype=bool)
    is_duplicate[first_indices] = False
    return counts[inverse] > 1, is_duplicate


def _count_duplicate_lines(
    words: TokenizedTexts, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    line_bounds = words.line_bounds()
    line_chars = segment_sums(word_lengths, np.searchsorted(words.starts, line_bounds))
    bounds = np.searchsorted(line_bounds, words.byte_bounds)
    _, is_duplicate = _flag_duplicates(
        words.line_hashes(line_bounds), offsets_to_segment_ids(bounds)
    )
    return {
        "n_dup_lines": segment_sums(is_duplicate & (line_chars > 0), bounds),
        "line_chars": segment_sums(line_chars * is_duplicate, bounds),
    }


def _count_repeated_ngrams(
    words: TokenizedTexts, word_lengths: np.ndarray, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    counts = {}
    text_ids = offsets_to_segment_ids(words.bounds)
    starts = np.arange(len(words))
    for n in sorted({_REPEAT_WINDOW, *ngram_sizes}):
        starts = starts[starts + n <= words.bounds[text_ids[starts] + 1]]
        is_non_unique, is_duplicate = _flag_duplicates(
            words.rolling.of(starts, starts + n), text_ids[starts]
        )
        # A longer n-gram can only repeat if its prefix does, which leaves few candidates to hash.
        starts, duplicate_starts = starts[is_non_unique], starts[is_duplicate]
        if n == _REPEAT_WINDOW:
            counts["n_repeat_words"] = segment_sums(
                words.covered(starts, starts + n), words.bounds
            )
        if n in ngram_sizes:
            covered_chars = word_lengths * words.covered(
                duplicate_starts, duplicate_starts + n
            )
            counts[f"ngram_chars_{n}"] = segment_sums(covered_chars, words.bounds)
    return counts


def _count_repeats(texts: pa.Array, ngram_sizes: list[int]) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    word_lengths = words.characters_before(words.ends) - words.characters_before(
        words.starts
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbol_offsets = np.flatnonzero(is_symbol[words.data])
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.byte_bounds)),
        **_count_duplicate_lines(words, word_lengths),
        **_count_repeated_ngrams(words, word_lengths, ngram_sizes),
    }


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, text_column: str
) -> DataFrame:
    """Return the wrapped documents with their quality metrics and rule results."""
    ngram_sizes = sorted(rules.max_ngram_coverage)
    names = [*_COUNT_COLUMNS, "line_chars", *(f"ngram_chars_{n}" for n in ngram_sizes)]

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def count_repeats(texts: pa.Array) -> pa.Array:
        parts = [
            _count_repeats(texts[chunk], ngram_sizes)
            for chunk in iter_chunk_slices(texts)
        ]
        columns = [np.concatenate([part[name] for part in parts]) for name in names]
        return pa.StructArray.from_arrays(columns, names)

    counts = prevent_filter_pushdown(count_repeats(F.col("row")[text_column])).alias(
        "counts"
    )
    metrics = wrap_rows(docs).select("row", counts).select("row", "counts.*")

    limits = {"line_coverage": ("line_chars", rules.max_line_coverage)} | {
        f"ngram_coverage_{n}": (f"ngram_chars_{n}", rules.max_ngram_coverage[n])
        for n in ngram_sizes
    }
    ratios = {
        name: zero_if_null(F.try_divide(numerator, "word_chars"))
        for name, (numerator, _) in limits.items()
    }
    n_words = F.col("n_words")
    too_short = n_words < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed_rule = F.when(too_short, "n_words").when(too_repetitive, "n_repeat_words")
    for name, (_, limit) in limits.items():
        failed_rule = failed_rule.when(ratios[name] > limit, name)
    return metrics.select(
        "row",
        *_COUNT_COLUMNS,
        (too_short | too_repetitive).alias("base_failed"),
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("failed_rule"),
        *(ratio.alias(name) for name, ratio in ratios.items()),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add repetition metrics and quality rule results to each document.

    Texts are never truncated. A null or empty text scores 0 on every metric and fails as too
    short. Duplicate rows get the same result, and empty input returns an empty DataFrame.

    Returns:
        The documents with these columns:

        - ``n_words``, ``word_chars``: the number of words, and of code points in those words.
        - ``n_symbols``: the number of ``SYMBOLS`` characters. No threshold applies to it.
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: the number of words in repeated trigrams, including first occurrences.
        - ``base_failed``: whether the document fails ``min_words`` or ``max_repeat_percent``.
        - ``kept``, ``failed_rule``: whether all rules pass and, if not, the first failing metric.
        - ``line_coverage``, ``ngram_coverage_N``: the fraction of ``word_chars`` in duplicate lines
          or N-grams. Overlaps count once, and first occurrences are excluded.
    """
    evaluated = _apply_quality_rules(docs, rules, text_column)
    return unwrap_rows(evaluated, *evaluated.columns[1:])


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with their columns unchanged."""
    return unwrap_rows(_apply_quality_rules(docs, rules, text_column).filter("kept"))
