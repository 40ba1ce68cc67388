import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from chartloom.functions.columns import hash_to_unit_interval
from chartloom.llm.identity import identity_hash, with_tiebreak
from chartloom.llm.jobs import mixed_documents
from chartloom.llm.mixing import fixed_weights, mix_sources, tempered_weights
from chartloom.llm.rows import wrap_rows
from chartloom.session import overridden
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    with_conflicting_columns,
    make_skewed_rows,
    make_documents_with_ids,
)
from tests.support import assert_rows, executed_plan, make_df

DOCUMENT_SCHEMA = "doc_id long, source string, n_chars long"


@pytest.fixture
def corpus(spark):
    sources = ["web"] * 9000 + ["books"] * 900 + [None] * 100
    rows = [
        (n, source, 40 if source == "books" else 10) for n, source in enumerate(sources)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_source_sizes_match_target_weights(corpus):
    weights = fixed_weights({"web": 2, "books": 6, None: 2})
    mixed = mix_sources(corpus, weights, size="n_chars", epochs=2)
    sizes = dict(mixed.groupBy("source").sum("n_chars").collect())
    assert sizes == pytest.approx(
        {"web": 50_800, "books": 152_400, None: 50_800}, rel=0.05
    )
    rates = mixed.select("source", "repetition_rate").distinct()
    assert_rows(
        rates, [("web", 50_800 / 90_000), ("books", 152_400 / 36_000), (None, 50.8)]
    )


@pytest.mark.parametrize("rate", [0.01, 1.0, 7.5, 900.0])
def test_copy_counts_match_poisson_inverse_cdf_of_hash(spark, rate):
    docs = spark.range(200).select(
        F.col("id").alias("doc_id"), F.lit("one").alias("source")
    )
    draws = docs.select(
        "doc_id", hash_to_unit_interval(F.xxhash64(F.lit(5), "doc_id"))
    ).collect()
    expected = {
        doc_id: n for doc_id, draw in draws if (n := poisson_quantile(rate, draw))
    }
    grouped = mix_sources(docs, tempered_weights(1), epochs=rate, seed=5).groupBy(
        "doc_id"
    )
    counts = grouped.agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no") + 1
    )
    assert_rows(counts, [(doc_id, n, n, n) for doc_id, n in expected.items()])


def test_output_order_is_random_and_depends_only_on_seed(
    spark, corpus, nothing_is_small
):
    def collect_order(docs, seed):
        mixed = mix_sources(docs, tempered_weights(2), seed=seed)
        return [(row.doc_id, row.copy_no) for row in mixed.collect()]

    baseline = collect_order(corpus, 0)
    with overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collect_order(corpus.repartition(5), 0) == baseline
    assert collect_order(corpus, 1) != baseline
    n_ascending = sum(later > earlier for earlier, later in zip(baseline, baseline[1:]))
    assert n_ascending / len(baseline) == pytest.approx(0.5, abs=0.02)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "a", -3),
        (3, "b", None),
        (4, "c", 9),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "copy_no", "size", "draw", "cdf"
    )
    mixed = mix_sources(
        docs, fixed_weights({"a": 1, "b": 1}), size="n_chars", epochs=20
    )
    assert_columns_preserved(mixed, docs, replaced=["copy_no"])
    rates = {1: 38, None: 38, 2: 38, 3: 20}
    docs_with_tiebreak = with_tiebreak(wrap_rows(docs, id="doc_id"))
    draws = docs_with_tiebreak.select(
        "id", hash_to_unit_interval(identity_hash(0))
    ).collect()
    assert len(set(draws)) == len(rows)
    expected = [
        (doc_id, copy_no, rates[doc_id])
        for doc_id, draw in draws
        if doc_id in rates
        for copy_no in range(poisson_quantile(rates[doc_id], draw))
    ]
    assert_rows(mixed.select("doc_id", "copy_no", "repetition_rate"), expected)
    assert mix_sources(docs, fixed_weights({})).isEmpty()


def test_rows_with_null_ids_are_sampled_independently_without_skew(spark):
    docs = spark.range(4000).select(
        F.lit(None).cast("long").alias("doc_id"),
        F.lit("one").alias("source"),
        F.col("id").cast("string").alias("text"),
        F.create_map(F.lit("kind"), F.lit("page")).alias("tags"),
    )
    mixed = mix_sources(docs, tempered_weights(1))
    n_sampled = mixed.select("text").distinct().count()
    assert n_sampled == pytest.approx(4000 * (1 - math.exp(-1)), rel=0.05)
    partition_counts = mixed.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 700


@pytest.mark.parametrize("hot_id", [-1, None])
def test_rows_with_duplicate_ids_are_sampled_independently_without_skew(spark, hot_id):
    docs = make_documents_with_ids(spark, make_skewed_rows(hot_id)).withColumn(
        "source", F.lit("one")
    )
    mixed = mix_sources(docs, tempered_weights(1), epochs=1.5)
    rows = mixed.withColumn("task", F.spark_partition_id()).collect()
    counts_by_kind = Counter(row.text.split()[0] for row in rows)
    assert counts_by_kind == pytest.approx(
        {"equal": 3000, "varied": 3000, "unique": 3000}, rel=0.06
    )
    assert max(Counter(row.task for row in rows).values()) < 1400
    repartitioned_mix = mix_sources(
        docs.repartition(7), tempered_weights(1), epochs=1.5
    )
    assert list(map(tuple, repartitioned_mix.collect())) == [row[:-1] for row in rows]


def test_job_plan_has_one_shuffle_and_no_python_udfs(spark, small_tables):
    plan = executed_plan(mixed_documents(spark, small_tables))
    assert plan.count("- Exchange") == 1
    assert not any(node in plan for node in ["Python", "Arrow", "RDD"])


def test_preserves_null_empty_and_long_texts(spark):
    docs = make_documents_with_ids(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "source", F.lit("web")
    )
    mixed = mix_sources(docs, tempered_weights(2), size=F.length("text"), epochs=30)
    assert_rows(mixed.select("doc_id", "text").distinct(), enumerate(EDGE_CASE_TEXTS))
