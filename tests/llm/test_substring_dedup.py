import random
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import functions as F

from chartloom.llm.jobs import deduplicated_passages, read_documents
from chartloom.llm.repeated_runs import find_repeated_runs
from chartloom.llm.rows import select_keyed_texts
from chartloom.llm.substring_dedup import (
    PassageRule,
    extract_paragraphs,
    remove_repeated_passages,
    find_near_duplicate_paragraphs,
)
from chartloom.workspace import scratch_tables
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_columns_preserved,
    documents,
    replace_words,
    brute_force_groups,
    make_unique_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows

PASSAGE = make_unique_text("passage", 80)


def find_repeated_words(
    texts: dict[int, str | None], n_words: int, removed=frozenset()
) -> set[tuple]:
    """Return (doc_id, position) for each word of a window left intact in an earlier document."""
    first_doc_by_window, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = WORD_PATTERN.findall(text or "")
        for start in range(len(words) - n_words + 1):
            window = " ".join(words[start : start + n_words])
            positions = [(doc_id, pos) for pos in range(start, start + n_words)]
            if first_doc_by_window.get(window, doc_id) != doc_id:
                repeated.update(positions)
            elif removed.isdisjoint(positions):
                first_doc_by_window[window] = doc_id
    return repeated


def removed_words(texts, rows) -> dict[tuple[int, int], str]:
    """Map each removed word's (doc_id, position) to the step that removed it."""
    steps = {}
    for row in rows:
        for span in row.removed_spans:
            first_word = len(WORD_PATTERN.findall(texts[row.doc_id][: span.start]))
            steps |= {
                (row.doc_id, first_word + i): span.found_by for i in range(span.n_words)
            }
    return steps


def to_keyed_texts(docs):
    return select_keyed_texts(docs, "doc_id", "text")


def test_removes_repeated_passages_from_example_documents(spark):
    near_duplicate = replace_words(PASSAGE, 1, 0)
    prefix = make_unique_text("passage", 49)
    a, b, c, d, e, f = (make_unique_text(seed, 60) for seed in range(6))
    cases = [
        (f"first\n{PASSAGE}\nholder", f"first\n{PASSAGE}\nholder"),
        (f"é\n\n{near_duplicate}\nend\n", "é\n\nend\n"),
        (f"{a} {PASSAGE} {b}", f"{a} {b}"),
        (f"{c} {PASSAGE}\nnext line", f"{c}\nnext line"),
        (f"{d} {prefix}", f"{d} {prefix}"),
        (f"{make_unique_text('passage', 50)}\t{e}", e),
        (PASSAGE.replace(" ", "\n\n"), ""),
        (f"{f}\nbetween\n{f}", f"{f}\nbetween"),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    result = remove_repeated_passages(documents(spark, [text for text, _ in cases]))
    rows = result.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert [row.removed_words for row in rows[:9]] == [0, 80, 80, 80, 0, 50, 80, 60, 0]
    assert [span[:3] for span in rows[1].removed_spans] == [
        (3, 3 + len(near_duplicate), 80)
    ]


def test_short_lines_merge_into_paragraph_until_blank_or_long_line(spark):
    text = "a b\nc d\n\ne f\ng h i j\nk\nl m"
    paragraphs = extract_paragraphs(
        to_keyed_texts(documents(spark, [text, "n"])), PassageRule(min_words=3)
    )
    assert_rows(
        paragraphs.select("first_word", "end_word", "text"),
        [(0, 4, b"a b\nc d\n"), (6, 10, b"g h i j\n"), (10, 13, b"k\nl m")],
    )


def test_paragraph_clusters_match_brute_force(spark, small_tables):
    texts = to_keyed_texts(read_documents(spark, small_tables))
    rows = extract_paragraphs(texts, PassageRule()).collect()
    paragraphs = {(row.id, row.first_word): row.text.decode() for row in rows}
    leaders = brute_force_groups(paragraphs, 5)
    expected = [(*key, *leader) for key, leader in leaders.items() if key != leader]
    duplicates = find_near_duplicate_paragraphs(texts, PassageRule())
    assert expected
    actual = duplicates.selectExpr(
        "id", "first_word", "leader.id AS a", "leader.first_word AS b"
    )
    assert_rows(actual, expected)


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(1)
    # A small vocabulary produces many overlapping repeats. One run appears in a third of the texts.
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(600)]
    texts += [
        f"{make_unique_text(n, n % 4)} {make_unique_text('hot', 12)}"
        for n in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts_df = to_keyed_texts(documents(spark, texts))
    word_counts = [len(WORD_PATTERN.findall(t or "")) for t in texts]
    trimmed_ids = [n for n in range(0, len(texts), 3) if word_counts[n] >= 15]
    spans = F.expr("array(named_struct('first_word', 4, 'end_word', 15))").alias(
        "spans"
    )
    removed_spans = texts_df.filter(F.col("id").isin(trimmed_ids)).select(
        "id", "variant", spans
    )
    removed = {(doc_id, pos) for doc_id in trimmed_ids for pos in range(4, 15)}
    with scratch_tables(spark, "test") as store:
        runs = find_repeated_runs(texts_df, 9, removed_spans, store).collect()
    actual = {
        (row.id, pos) for row in runs for pos in range(row.first_word, row.end_word)
    }
    assert (
        actual - removed
        == find_repeated_words(dict(enumerate(texts)), 9, removed) - removed
    )


def test_paragraph_and_run_dedup_match_brute_force_and_keep_one_copy(spark):
    rng = random.Random(2)
    long_text = make_unique_text("long", 500)
    short_text = make_unique_text("short", 60)
    # The first document with the short passage is fully removed as a near-duplicate of document 0.
    texts = [
        long_text,
        f"{long_text} {short_text}",
        f"{make_unique_text('a', 70)} {short_text} {make_unique_text('b', 70)}",
        short_text,
    ]
    passages = [make_unique_text(n, rng.choice([50, 70, 400])) for n in range(12)]
    for n in range(40):
        lines = (
            " ".join(rng.sample(passages, rng.choice([1, 1, 2])))
            for _ in range(n % 3 + 1)
        )
        texts.append(
            "\n".join(replace_words(line, rng.randrange(2), n) for line in lines)
        )

    paragraphs = {}
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        starts = accumulate((len(line.split()) for line in lines), initial=0)
        paragraphs |= {(doc_id, start): line for start, line in zip(starts, lines)}
    duplicates = [
        key
        for key, leader in brute_force_groups(paragraphs, 5).items()
        if key != leader
    ]
    removed = {
        (n, start + i)
        for n, start in duplicates
        for i in range(len(paragraphs[n, start].split()))
    }
    expected = dict.fromkeys(
        find_repeated_words(dict(enumerate(texts)), 50, removed), "repeated_run"
    )
    expected |= dict.fromkeys(removed, "similar_paragraph")

    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert removed_words(texts, rows) == expected
    assert [row.doc_id for row in rows if short_text in row.text] == [2]


def test_removes_all_repeated_passages_from_corpus(spark, medium_tables):
    texts = dict(
        read_documents(spark, medium_tables).select("doc_id", "text").collect()
    )
    rows = deduplicated_passages(spark, medium_tables).collect()
    actual = removed_words(texts, rows)
    removed_by_doc = defaultdict(set)
    paragraph_words = {
        word for word, step in actual.items() if step == "similar_paragraph"
    }
    assert actual.keys() == paragraph_words | find_repeated_words(
        texts, 50, paragraph_words
    )
    for doc_id, pos in actual:
        removed_by_doc[doc_id].add(pos)
    overlapping_doc_ids = {doc_id for doc_id, _ in find_repeated_words(texts, 10)}

    for row in rows:
        text, removed = texts[row.doc_id], removed_by_doc[row.doc_id]
        words = list(WORD_PATTERN.finditer(text))
        assert len(removed) == row.removed_words
        assert WORD_PATTERN.findall(row.text) == [
            word[0] for n, word in enumerate(words) if n not in removed
        ]
        is_repetitive = len({word[0] for word in words}) < 0.4 * len(words)
        assert row.text == text or row.doc_id in overlapping_doc_ids or is_repetitive


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    long_text = make_unique_text("long", 70_000)
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, "other")]
    rows += [(2, f"{long_text} {PASSAGE}")] * 2
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "spans", "cut", "variant", "removed_words"
    )
    result = remove_repeated_passages(docs)
    assert_columns_preserved(result, docs, replaced=["removed_words"])
    assert_rows(
        result.select("doc_id", "text"), [*rows[:4], (2, long_text), (2, long_text)]
    )
