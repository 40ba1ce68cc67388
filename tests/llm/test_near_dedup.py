import random

import pytest
from pyspark.sql import functions as F

from chartloom.llm import similarity
from chartloom.llm.jaccard import assign_prefix_filter_cells
from chartloom.llm.jobs import expected_sql, near_duplicates
from chartloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from chartloom.llm.similarity import SimilarityConfig
from chartloom.session import overridden
from chartloom.workspace import scratch_tables
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_groups,
    make_unique_text,
    shingles,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows, make_df, query


def assert_matches_all_pairs(spark, texts, config=SimilarityConfig()):
    groups = brute_force_groups(dict(enumerate(texts)), config.shingle_words)
    expected = [
        (
            doc_id,
            len(shingles(text, config.shingle_words)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(find_near_duplicate_groups(documents(spark, texts), config), expected)
    return groups


def test_grouping_handles_threshold_transitivity_casing_and_edge_cases(spark):
    # With 5-word shingles, the first 84 of 104 words have a Jaccard similarity of exactly 0.8
    # to the full text; the first 83 fall below the threshold.
    at_threshold = [
        make_unique_text(1, 104),
        make_unique_text(1, 84),
        make_unique_text(2, 104),
        make_unique_text(2, 83),
    ]
    chain = [make_unique_text(3, n_words) for n_words in (150, 84, 125, 104)]
    case_variants = ["Four WORDS\tare  one", "four words are one", "É", "é"]
    long_texts = [
        make_unique_text(4, 80_000),
        make_unique_text(4, 70_000),
        make_unique_text(4, 20_000),
    ]
    groups = assert_matches_all_pairs(
        spark, at_threshold + chain + case_variants + long_texts + EDGE_CASE_TEXTS * 2
    )
    assert list(groups.values())[:15] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
        12,
        14,
    ]


def test_oversized_cells_do_not_miss_matches(spark, nothing_is_small, monkeypatch):
    base = make_unique_text("base", 200)
    passage = make_unique_text("passage", 60)
    variants = [replace_words(base, 1 + seed % 7, seed) for seed in range(150)]
    shared_passage_texts = [
        f"{make_unique_text(seed, 5 + seed % 30)} {passage}" for seed in range(150)
    ]
    near_duplicate_texts = [
        f"{text} more" for text in variants[::5] + shared_passage_texts[::5]
    ]
    words = make_unique_text("drift", 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts = (
        variants
        + shared_passage_texts
        + near_duplicate_texts
        + sliding_windows
        + [base] * 250
    )
    random.Random(0).shuffle(texts)

    tiling_calls = []
    original_covering_tiles = similarity._covering_tiles
    monkeypatch.setattr(
        similarity,
        "_covering_tiles",
        lambda *args: tiling_calls.append(1) or original_covering_tiles(*args),
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert_matches_all_pairs(spark, texts, SimilarityConfig(tile_sets=4))
    assert tiling_calls


def test_prefix_filter_prunes_texts_that_only_share_a_passage(spark):
    texts = [
        f"{make_unique_text(seed, 12)} {make_unique_text('passage', 60)}"
        for seed in range(300)
    ]
    nodes = documents(spark, [*texts, f"{texts[0]} more"]).select(
        F.col("doc_id").alias("node"),
        F.col("doc_id").alias("component"),
        (F.size(F.split("text", " ")) - 4).alias("n_shingles"),
        "text",
    )
    with scratch_tables(spark, "test") as store:
        cells = assign_prefix_filter_cells(nodes, 5, 80, store)
        assert_rows(cells.select("node").distinct(), [(0,), (300,)])


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = make_unique_text(1, 80)
    other_text = make_unique_text(2, 80)
    expected_rows = [
        (1, text),
        (2, other_text),
        (None, text),
        (3, None),
        (3, None),
        (4, None),
        (5, ""),
    ]
    duplicate_rows = [(1, text), (2, text), (2, text), (6, replace_words(text, 1, 0))]

    def make_docs(rows):
        return with_conflicting_columns(
            make_documents_with_ids(spark, rows),
            "leader",
            "variant",
            "kept",
            "n_shingles",
        )

    assert_rows(
        drop_near_duplicates(make_docs(expected_rows + duplicate_rows)),
        make_docs(expected_rows),
    )


def test_tiebreak_on_min_id_is_independent_of_row_order(spark, nothing_is_small):
    text = make_unique_text(1, 200)
    rows = [
        (1, variant, f"site {n}")
        for variant in (text, f"{text} more")
        for n in range(20)
    ]
    schema = "doc_id long, text string, source string"
    input_dfs = make_df(spark, schema, rows), make_df(
        spark, schema, rows[::-1]
    ).repartition(3)
    result, reversed_result = (drop_near_duplicates(df).collect() for df in input_dfs)
    assert len(result) == 1 and result == reversed_result and tuple(result[0]) in rows


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_corpus_groups_match_all_pairs_sql(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        near_duplicates(spark, data_dir),
        query(data_dir, expected_sql("near_duplicates")),
    )


def test_keeps_distinct_texts_with_same_id_on_32_bit_hash_collision(spark):
    texts = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    texts_by_hash = texts.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    rows = [
        (1, text) for text in texts_by_hash.filter(F.size("texts") > 1).first().texts
    ]
    assert_rows(drop_near_duplicates(make_documents_with_ids(spark, rows)), rows)
