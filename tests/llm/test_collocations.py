"""Tests for phrase collocations against brute-force n-gram counts. The texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartloom.llm import collocations, phrase_sieve
from chartloom.llm.collocations import (
    PhraseRule,
    get_top_phrases,
    phrase_counts,
    score_phrases,
)
from chartloom.llm.jobs import expected_sql, phrase_collocations, read_documents
from chartloom.llm.phrase_sieve import build_sieve, count_fragments
from chartloom.operators.lookup import BROADCAST_BYTES
from chartloom.session import overridden
from tests.llm.texts import EDGE_CASE_TEXTS, make_unique_text, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows,
    executed_plan,
    make_df,
    query,
    track_shuffle_records,
)

DOCUMENT_SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_scores(rows, rule: PhraseRule) -> list[tuple]:
    counts = reference_ngram_counts(rows, rule.max_words)
    candidates = {
        key
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= rule.min_count
    }
    subsumed = {
        (lang, ngram)
        for lang, words in candidates
        for ngram in (
            words[i:j] for i in range(len(words)) for j in range(len(words) + 1)
        )
        if ngram != words
        and 100 * counts[lang, words] >= rule.absorbing_percent * counts[lang, ngram]
    }
    scored = []
    for lang, words in candidates - subsumed:
        freq, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * freq * total // (split[0] * split[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                freq,
                left,
                right,
                total,
                1000 * freq * total // (left * right),
            )
        )
    return scored


def make_random_texts(n_texts: int) -> list[tuple]:
    rng = random.Random(3)
    tokens = [*"aAbcÉé🙂～", "ab", "x y", *(f"rare{n}" for n in range(200)), *".,\n\r?"]
    weights = [30] * 10 + [0.3] * 200 + [6] * 5

    def make_text() -> str:
        sampled = rng.choices(tokens, weights, k=rng.randrange(90))
        return "".join(token + rng.choice([" ", " ", "\t ", ""]) for token in sampled)

    return [
        (rng.choice(["en", "en", "", "und", None]), make_text()) for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("rule", "settings"),
    [(PhraseRule(5, 3), {}), (PhraseRule(3, 4, 60), NO_BROADCAST_CONF)],
)
def test_scores_match_reference_with_and_without_sieve(spark, rule, settings):
    rows = [
        *make_random_texts(600),
        *(
            ("en", text)
            for text in [*EDGE_CASE_TEXTS, make_unique_text("long", 150)] * 4
        ),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3), "phrase", "n", "fragment"
    )
    with overridden(spark, settings):
        assert_rows(score_phrases(docs, rule), reference_scores(rows, rule))


def test_example_texts_have_expected_top_phrases(spark):
    rows = [
        ("en", "New York City. new  york, New\tYork city; in new\nyork"),
        ("fr", "ha ha ha ha"),
    ]
    assert_rows(
        get_top_phrases(
            score_phrases(
                make_df(spark, DOCUMENT_SCHEMA, rows), PhraseRule(min_count=2)
            ),
            9,
        ),
        [
            ("en", 1, "new york city", 2, 4, 2, 11, 2750),
            ("en", 2, "new york", 3, 4, 4, 11, 2062),
            ("fr", 1, "ha ha", 3, 4, 4, 4, 750),
            ("fr", 2, "ha ha ha", 2, 4, 3, 4, 666),
        ],
    )


def test_breaks_ties_by_frequency_then_byte_order(spark):
    rows = [
        ("en", "🙂", 1, 5),
        ("en", "～", 1, 5),
        ("en", "z", 2, 5),
        ("en", "a", 9, 4),
    ]
    ranked = get_top_phrases(
        make_df(spark, "lang string, phrase string, a long, score long", rows), 3
    )
    assert_rows(ranked.select("rank", "phrase"), [(1, "z"), (2, "～"), (3, "🙂")])


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        (10**13 + 7, 10**15 - 1, 10**13 + 7, 10**15),
        (3**25, 2**49, 3**26, 2**45 + 1),
    ]
    scores = make_df(spark, "a long, n long, l long, r long", rows).select(
        collocations._association_score()
    )
    assert_rows(
        scores,
        [(1000 * freq * total // (left * right),) for freq, total, left, right in rows],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .\n")]])
def test_input_without_words_yields_no_phrases(spark, rows):
    assert get_top_phrases(
        score_phrases(make_df(spark, DOCUMENT_SCHEMA, rows), PhraseRule(2, 1)), 5
    ).isEmpty()


def test_plan_uses_lead_for_windows_and_single_rollup_for_counts(spark):
    plan = executed_plan(
        phrase_counts(
            make_df(spark, DOCUMENT_SCHEMA, make_random_texts(20)), PhraseRule(5, 2)
        )
    )
    assert plan.count("lead(word") == 5
    assert [plan.count(f" {node} ") for node in ("Generate", "Expand", "Exchange")] == [
        1,
        1,
        3,
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_rollup_shuffle_excludes_padding_and_rare_max_length_phrases(spark):
    text = ".".join(f"a{n} b{n} c{n} d{n} e{n}" for n in range(100))
    with track_shuffle_records(spark) as n_shuffled:
        assert_rows(
            phrase_counts(make_df(spark, DOCUMENT_SCHEMA, [("en", text)])),
            [("en", "", 0, 500)],
        )
    n_fragments = 100
    n_windows = 500
    n_prefixes = 100 * (5 + 4 + 3 + 2)
    max_totals = 20
    assert n_shuffled() <= n_fragments + n_windows + n_prefixes + max_totals


def test_sieve_respects_broadcast_limit_and_avoids_most_of_shuffle(
    spark, medium_tables
):
    texts = read_documents(spark, medium_tables).select("lang", "text")
    aggregations = F.sum(F.col("n") * F.col("n_starts")), F.sum("n_starts")
    n_words, n_windows = count_fragments(texts, 100, 5).agg(*aggregations).first()
    assert n_windows < 0.1 * n_words
    with overridden(spark, {BROADCAST_BYTES: 20_000}):
        assert build_sieve(texts, 10).nbytes <= 20_000
        assert build_sieve(texts, 2).nbytes <= 20_000
    with overridden(spark, {BROADCAST_BYTES: 8_000}):
        assert build_sieve(texts, 100) is None


def test_sieve_with_many_counters_per_bit_still_prunes_and_preserves_counts(
    spark, medium_tables
):
    texts = read_documents(spark, medium_tables).select("lang", "text")
    rule = PhraseRule(5, 10)
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_ngram_counts(
            texts.collect(), rule.max_words
        ).items()
        if n >= rule.min_count or not words
    ]
    with overridden(spark, {BROADCAST_BYTES: 8_192}):
        assert np.unpackbits(build_sieve(texts, rule.min_count)).mean() < 0.25
        assert_rows(phrase_counts(texts, rule), expected)


def test_counter_indices_beyond_32_bits_set_correct_sieve_bits():
    batch = pa.record_batch({"lang": ["en"], "text": ["a b. a b. c"]})
    counters = phrase_sieve._DistributedCounters(n_blocks=8_192, depth=16, min_count=2)
    sieve = np.zeros((counters.n_blocks, 8_192), np.uint8)
    for block in counters.full(counters.hits([batch])):
        sieve[block["block"][0].as_py()] = np.frombuffer(
            block["bits"][0].as_py(), np.uint8
        )
    assert np.count_nonzero(sieve) == len(["a", "b", "a b"])
    fragments = phrase_sieve._extract_fragments(batch, sieve.ravel(), 5)
    assert [(row["fragment"], row["n"]) for row in fragments.to_pylist()] == [
        (b"a b", 2),
        (b"", 1),
    ]


def test_job_matches_reference_sql(spark, medium_tables):
    expected = query(medium_tables, expected_sql("phrase_collocations"))
    assert len(expected) > 50
    assert_rows(phrase_collocations(spark, medium_tables), expected)
