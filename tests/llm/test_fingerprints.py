import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartloom.llm import fingerprints
from chartloom.llm.fingerprints import (
    ALPHABET,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from chartloom.llm.jobs import document_fingerprints, read_documents
from tests.llm.texts import EDGE_CASE_TEXTS, documents, replace_words, make_unique_text
from tests.support import make_df


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(*map(fingerprint, pairs_df.columns))
        ).collect()
    ]


def window_hash(window: bytes) -> int:
    value = (
        int.from_bytes(window.rjust(8, b"\0"), "little") + 0x9E3779B97F4A7C15
    ) % 2**64
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]:
        value = (value ^ value >> shift) * factor % 2**64
    return value


def fingerprint_byte_by_byte(text: str | None) -> str:
    data = (text or "").encode()
    hashes = [
        window_hash(data[max(end - 7, 0) : end]) for end in range(1, len(data) + 1)
    ]

    def compute_signature(block_size: int) -> str:
        chunks, bytes_since_trigger = [[]], 0
        for value in hashes:
            chunks[-1].append(value)
            bytes_since_trigger += 1
            if value < 2**64 // block_size:
                chunks += [[]] * (4 * bytes_since_trigger >= block_size)
                bytes_since_trigger = 0
        distinct_hashes = dict.fromkeys(sum(chunk) % 2**64 for chunk in chunks if chunk)
        return "".join(ALPHABET[value % 64] for value in distinct_hashes)

    size = next(3 << power for power in range(60) if 64 * (3 << power) >= len(data))
    while (
        size > 3
        and len(compute_signature(size)) < 16
        and len(compute_signature(size // 2)) <= 256
    ):
        size //= 2
    return f"{size}:{compute_signature(size)}:{compute_signature(2 * size)}"


@pytest.mark.parametrize("slice_bytes", [5, 1000, 65_536])
def test_fingerprints_match_bytewise_reference(monkeypatch, slice_bytes):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", slice_bytes)
    texts = [text and text[:3000] for text in EDGE_CASE_TEXTS] + [
        make_unique_text(n, 3**n) for n in range(8)
    ]
    texts += [
        make_unique_text(n, n) * 130 + make_unique_text("body", 300) for n in (1, 2, 9)
    ]
    actual = fingerprints._compute_fingerprints(pa.array(texts))
    assert list(actual) == list(map(fingerprint_byte_by_byte, texts))


def test_shared_periodic_prefix_does_not_dominate_similarity(spark):
    prefixes = [
        "Retionly " * 130,
        "Retionly " * 9000,
        *(make_unique_text(n, n) * 130 for n in range(1, 9)),
    ]
    cases = [
        (prefix, make_unique_text(n, 600), make_unique_text(-n, 600))
        for prefix in prefixes
        for n in range(11, 16)
    ]
    unrelated_scores = compute_similarities(
        spark,
        [(prefix + body, prefix + other_body) for prefix, body, other_body in cases],
    )
    same_body_scores = compute_similarities(
        spark, [(prefix + body, body) for prefix, body, _ in cases]
    )
    assert max(unrelated_scores) == 0 and min(same_body_scores) > 0.7


@settings(deadline=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


def test_fingerprint_is_independent_of_adjacent_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a", "ab", "abcdefg", make_unique_text(1, 500)]
    docs = documents(spark, texts * 5 + texts[::-1]).select("text", fingerprint("text"))
    distinct_rows = docs.distinct().collect()
    assert len(distinct_rows) == len(texts)
    assert dict(distinct_rows)[None] == dict(distinct_rows)[""] == "3::"


def test_similarity_decreases_with_more_edits(spark):
    text = make_unique_text(1, 700)
    first_half = text[: len(text) // 2]
    variants = [
        text,
        "new start " + text,
        replace_words(text, 10, 0),
        first_half + make_unique_text(2, 350),
        make_unique_text(3, 700),
    ]
    identical, shifted, edited, half_replaced, unrelated = compute_similarities(
        spark, [(text, t) for t in variants]
    )
    assert (
        identical == 1 > shifted > 0.9 > edited > half_replaced > 0.35
        and unrelated == 0
    )


def test_only_compatible_block_sizes_are_compared(spark):
    text = make_unique_text(1, 700)
    pairs = [(text, text + make_unique_text(2, n_words)) for n_words in (700, 7000)]
    score_2x, score_11x = compute_similarities(spark, pairs)
    assert score_2x > 0.5 and score_11x == 0
    assert compute_similarities(spark, [pair[::-1] for pair in pairs]) == [
        score_2x,
        score_11x,
    ]


def test_suffix_affects_fingerprint_of_long_and_periodic_texts(spark):
    for body in (make_unique_text(1, 100_000), make_unique_text(2, 6) * 3000):
        texts = [body + make_unique_text(seed, 3) for seed in range(8)]
        digests = {
            row[0]
            for row in documents(spark, texts).select(fingerprint("text")).collect()
        }
        assert len(digests) > 4
        assert all(len(part) <= 128 for digest in digests for part in digest.split(":"))


def test_similarity_is_null_for_null_fingerprint(spark):
    null_fingerprint = F.lit(None).cast("string")
    assert (
        spark.range(1)
        .select(fingerprint_similarity(null_fingerprint, F.lit("3::")))
        .first()[0]
        is None
    )


def test_fingerprint_collisions_are_rare(spark, medium_tables):
    n_texts = read_documents(spark, medium_tables).select("text").distinct().count()
    n_fingerprints = (
        document_fingerprints(spark, medium_tables)
        .select("fingerprint")
        .distinct()
        .count()
    )
    assert 0.99 * n_texts <= n_fingerprints <= n_texts
