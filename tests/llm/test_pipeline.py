import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartloom.cli import build_parser, run
from chartloom.llm.jobs import JOBS, read_conversations, read_documents, read_pages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_words,
    make_unique_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def no_rows(spark, small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    stored(read_pages(spark, small_tables).limit(0), data_dir, "pages")
    stored(read_conversations(spark, small_tables).limit(0), data_dir, "conversations")
    return stored(read_documents(spark, small_tables).limit(0), data_dir, "documents")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_unique_text("passage", 60)
    clean_texts = {n: make_unique_text(n, 100) for n in range(10, 70)} | {
        70: make_unique_text("long", 30_000)
    }
    duplicate_texts = {
        1: f"{make_unique_text('a', 100)} {passage}",
        2: f"{make_unique_text('b', 100)} {passage}",
        3: passage,
        80: clean_texts[10],
        81: replace_words(clean_texts[11], 1, 0),
    }
    texts = duplicate_texts | clean_texts | dict(enumerate(EDGE_CASE_TEXTS, start=100))
    rows = [
        (n, text, None, ["a", "a", None][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    null_id_row = (None, make_unique_text("no id", 60), None, None, None)
    duplicate_row = rows[5]
    base_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, null_id_row, duplicate_row])
    input_df = with_conflicting_columns(base_df, "removed_words", "copy_no")

    results, docs = [], input_df
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(docs := spark.read.parquet(str(tmp_path / name)))
    filtered, deduplicated, trimmed, mixed, pieces = results
    for result in results[:-1]:
        assert result.dtypes == input_df.dtypes
        assert_columns_preserved(result, input_df)

    unchanged_rows = [*clean_texts.items(), null_id_row[:2]]
    assert_rows(
        filtered.select("doc_id", "text"),
        [*duplicate_texts.items(), *unchanged_rows, duplicate_row[:2]],
    )
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [*list(duplicate_texts.items())[:3], *unchanged_rows],
    )
    expected_trimmed = [(1, duplicate_texts[1]), (2, make_unique_text("b", 100))]
    assert_rows(trimmed.select("doc_id", "text"), [*expected_trimmed, *unchanged_rows])
    assert trimmed.filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert (
        mixed.subtract(trimmed).isEmpty() and mixed.count() > mixed.distinct().count()
    )
    assert_rows(pieces.filter("start = 0").select("doc_id"), mixed.select("doc_id"))


def test_passage_dedup_keeps_one_copy_when_first_containing_document_is_dropped(
    spark, tmp_path
):
    long_passage = make_unique_text("long", 500)
    short_passage = make_unique_text("short", 60)
    texts = [
        long_passage,
        f"{long_passage} {short_passage}",
        short_passage,
        f"{make_unique_text('own', 70)} {short_passage}",
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, "en", "a", 0) for n, text in enumerate(texts)],
    )
    deduplicated = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(0, long_passage), (2, short_passage), (3, make_unique_text("own", 70))],
    )


def test_pipeline_fills_all_sequences_except_last(spark, small_tables):
    lengths = (
        corpus_pipeline.run(spark, small_tables).groupBy("sequence_id").sum("length")
    )
    *full_sequences, (_, last_length) = sorted(lengths.collect())
    assert (
        full_sequences
        == [(sequence_id, 1024) for sequence_id in range(len(full_sequences))]
        and 0 < last_length <= 1024
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


def test_jobs_run_from_the_command_line(spark, small_tables, capsys):
    parser = build_parser({job.__name__: job for job in JOBS})
    run(spark, parser.parse_args(["shard_manifest", small_tables, "--n-shards", "3"]))
    assert "text_crc32" in capsys.readouterr().out
