from collections import Counter

import pytest

from chartloom.llm.jobs import expected_sql, quality_verdicts, read_documents
from chartloom.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_columns_preserved,
    documents,
    make_unique_text,
    stored,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows, executed_plan, query


def run_quality_rules(spark, *texts, **rules):
    return (
        evaluate_quality(documents(spark, texts), QualityRules(**rules))
        .orderBy("doc_id")
        .collect()
    )


def reference_quality_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(filter(WORD_PATTERN.search, text.split("\n")))
    n_chars = len("".join(words))

    def find_duplicate_ngram_words(n: int, include_first: bool) -> list[str]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        first_positions = {}
        covered_positions = set()
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1 and (
                first_positions.setdefault(ngram, start) < start or include_first
            ):
                covered_positions.update(range(start, start + n))
        return [words[position] for position in covered_positions]

    dup_line_chars = sum(
        len("".join(WORD_PATTERN.findall(line))) * (n - 1)
        for line, n in line_counts.items()
    )
    dup_ngram_chars = {
        f"ngram_coverage_{n}": len("".join(find_duplicate_ngram_words(n, False)))
        for n in range(5, 11)
    }
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_duplicate_ngram_words(3, True)),
        "base_failed": len(words) < 50
        or 2 * len(find_duplicate_ngram_words(3, True)) > len(words),
        "line_coverage": dup_line_chars / (n_chars or 1),
        **{
            name: n_covered / (n_chars or 1)
            for name, n_covered in dup_ngram_chars.items()
        },
    }


def test_rolling_hash_metrics_match_word_level_reference(spark, small_tables):
    texts = [row.text for row in read_documents(spark, small_tables).collect()]
    for row in run_quality_rules(spark, *texts, *EDGE_CASE_TEXTS):
        assert reference_quality_metrics(row.text or "").items() <= row.asDict().items()


def test_metrics_match_worked_example(spark):
    (row,) = run_quality_rules(
        spark, "aé b c #\n\naé b c #\n \n \nd <e> aé b c", max_ngram_coverage={2: 1}
    )
    assert (row.n_words, row.word_chars, row.n_symbols) == (13, 18, 4)
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 11)
    assert row.line_coverage == pytest.approx(5 / 18)
    assert row.ngram_coverage_2 == pytest.approx(9 / 18)


def test_rule_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_repeated: int, separator: str = " ") -> str:
        passage = make_unique_text("passage", n_repeated)
        return separator.join(
            [passage, make_unique_text("rest", 100 - 2 * n_repeated), passage]
        )

    boundary_texts = [
        make_unique_text(0, 49),
        make_unique_text(0, 50),
        make_repetitive_text(10),
        make_repetitive_text(11),
        make_repetitive_text(26),
    ]
    failed_rules = [
        row.failed_rule for row in run_quality_rules(spark, *boundary_texts)
    ]
    assert failed_rules == [
        "n_words",
        None,
        None,
        "ngram_coverage_10",
        "n_repeat_words",
    ]

    repetitive_texts = [
        make_repetitive_text(25),
        make_repetitive_text(20, "\n"),
        make_repetitive_text(21, "\n"),
    ]
    rows = run_quality_rules(spark, *repetitive_texts, max_ngram_coverage={})
    verdicts = [(row.base_failed, row.kept) for row in rows]
    assert verdicts == [(False, True), (False, True), (False, False)]


def test_repetition_is_not_counted_across_documents(spark):
    rows = run_quality_rules(spark, *[make_unique_text(1, 60)] * 9)
    assert {(row.n_repeat_words, row.n_dup_lines, row.kept) for row in rows} == {
        (0, 0, True)
    }


def test_edge_case_and_long_texts_match_sql(spark, tmp_path):
    long_text = f"{make_unique_text(1, 40_000)}\n{make_unique_text(1, 30_000)}"
    data_dir = stored(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), tmp_path, "documents"
    )
    expected = query(data_dir, expected_sql("quality_verdicts"))
    assert_rows(quality_verdicts(spark, data_dir), expected)


def test_corpus_verdicts_match_sql_in_single_pass(spark, small_tables):
    verdicts = quality_verdicts(spark, small_tables)
    assert_rows(verdicts, query(small_tables, expected_sql("quality_verdicts")))
    plan = executed_plan(verdicts.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_documents_labelled_high_quality_pass_filter(spark, medium_tables):
    positive_labels = spark.read.parquet(f"{medium_tables}/labels.parquet").filter(
        "quality = 1"
    )
    eligible_docs = (
        quality_verdicts(spark, medium_tables)
        .join(positive_labels, "doc_id")
        .filter("n_words >= 50")
    )
    assert eligible_docs.filter("kept").count() >= 0.99 * eligible_docs.count()


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, make_unique_text(1, 60)),
        (1, make_unique_text(1, 60)),
        (None, make_unique_text(2, 60)),
        (2, None),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "Kept", "counts", "line_chars"
    )
    assert_columns_preserved(evaluate_quality(docs), docs, replaced=["Kept"])
    assert_rows(drop_low_quality(docs), docs.filter("text IS NOT NULL"))
