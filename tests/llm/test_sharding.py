import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartloom.functions.columns import hash_to_unit_interval
from chartloom.llm.jobs import read_documents, shard_manifest
from chartloom.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
)
from chartloom.session import overridden
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    stored,
    with_conflicting_columns,
    make_skewed_rows,
    make_documents_with_ids,
)
from tests.support import assert_rows, executed_plan


def ids(spark, n_rows):
    return spark.range(n_rows).toDF("doc_id")


def checked_shard_sizes(assigned) -> Counter:
    """Assert that each shard's slots are contiguous from 0 and return the row count per shard."""
    shard_slots = sorted(
        (row.shard, row.slot) for row in assigned.select("shard", "slot").collect()
    )
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    ring = build_hash_ring(7, 5)
    capacities = compute_shard_capacities(1000, 7, slack)
    loads = Counter()
    insertion_order = hash_to_unit_interval(F.xxhash64(F.lit("turn"), "doc_id"))
    hashed_rows = (
        ids(spark, 1000)
        .select(F.xxhash64("doc_id"), insertion_order, "doc_id")
        .collect()
    )
    node_assignments = [
        (bisect_left(ring, (key_hash,)) % len(ring), *rest)
        for key_hash, *rest in hashed_rows
    ]
    expected = []
    for node_index, _, doc_id in sorted(node_assignments):
        candidate_shards = (shard for _, shard in ring[node_index:] + ring[:node_index])
        shard = next(
            shard for shard in candidate_shards if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    assigned = assign_shards(
        ids(spark, 1000), 7, virtual_nodes=5, slack=slack, rows_per_lane=10
    )
    assert_rows(assigned, expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.10), (0.25, 0.055)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        assign_shards(ids(spark, 20_000), n, slack=slack) for n in (24, 25)
    )
    assert max(checked_shard_sizes(after).values()) <= 800 * (1 + slack)
    moved = before.select("doc_id", "shard").exceptAll(after.select("doc_id", "shard"))
    assert moved.count() <= most_moved * 20_000


def test_hot_key_overflows_to_other_shards_and_is_ranked_without_skew(spark):
    docs = ids(spark, 6000).withColumn(
        "host", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id"))
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assigned = assign_shards(docs, 12, key_column="host", rows_per_lane=100)
        assert set(checked_shard_sizes(assigned).values()) == {500}
        partition_counts = assigned.groupBy(F.spark_partition_id()).agg(
            F.count("slot").alias("n")
        )
        assert partition_counts.agg(F.max("n")).first()[0] < 1500


def test_rows_with_null_ids_are_ranked_deterministically_without_skew(spark):
    docs = make_documents_with_ids(
        spark, [(n if n % 2 else None, f"text {n}") for n in range(6000)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assigned = assign_shards(docs, 12, rows_per_lane=100)
        assert set(checked_shard_sizes(assigned).values()) == {500}
        partition_counts = assigned.groupBy(F.spark_partition_id()).agg(
            F.count("slot").alias("n")
        )
        assert partition_counts.agg(F.max("n")).first()[0] < 1500
    assert_rows(assign_shards(docs.repartition(7), 12, rows_per_lane=100), assigned)


@pytest.mark.parametrize("hot_id", [-1, None])
def test_rows_with_duplicate_ids_are_ranked_without_skew(
    spark, nothing_is_small, hot_id
):
    docs = make_documents_with_ids(spark, make_skewed_rows(hot_id))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assigned = assign_shards(docs, 12, rows_per_lane=100)
        assert set(checked_shard_sizes(assigned).values()) == {500}
        partition_counts = assigned.groupBy(F.spark_partition_id()).agg(
            F.count("slot").alias("n")
        )
        assert partition_counts.agg(F.max("n")).first()[0] < 1500
    assert_rows(assigned.select("doc_id", "text"), docs)
    assert_rows(assign_shards(docs.repartition(7), 12, rows_per_lane=100), assigned)


def test_handles_fewer_rows_than_shards_with_duplicates_nulls_and_conflicting_columns(
    spark,
):
    rows = [(1, "a"), (1, "a"), (None, None), (None, ""), (2, "b")]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "shard", "node", "lane", "rank"
    )
    assigned = assign_shards(docs, 24)
    assert_columns_preserved(assigned, docs, replaced=["shard"])
    assert_rows(assigned.select("doc_id", "text"), rows)
    assert set(checked_shard_sizes(assigned).values()) == {1}


def test_manifest_is_balanced_and_uses_no_python_udfs(spark, small_tables, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row.text for row in read_documents(spark, small_tables).collect()),
    ]
    manifest = shard_manifest(
        spark, stored(documents(spark, texts), tmp_path, "documents")
    )
    counts = checked_shard_sizes(manifest)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) == 1
    )
    encoded_texts = [(text or "").encode() for text in texts]
    assert_rows(
        manifest.drop("shard", "slot"),
        [
            (n, len(text) + 8, zlib.crc32(text), "rows", None)
            for n, text in enumerate(encoded_texts)
        ],
    )
    assert not any(
        node in executed_plan(manifest) for node in ["Python", "Arrow", "RDD"]
    )


def test_manifest_does_not_shuffle_text_column(spark, small_tables, capsys):
    shard_manifest(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchange_inputs and not any(
        re.search(r"\btext#", columns) for columns in exchange_inputs
    )
    assert not re.search(r"struct\([^()]*\btext, ", plan)
