"""Tests for the many-to-one join (broadcast and salted) and the checks built on it."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartloom.operators.joins import DuplicateKeyError, audit_left_join, left_join
from chartloom.operators.lookup import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    lookup,
    measure_bytes,
)
from chartloom.operators.narrowing import (
    KeyFilter,
    build_join_prefilter,
    anti_join_keys,
)
from chartloom.operators.reconcile import fingerprint, reconcile, unmatched_rows
from chartloom.session import overridden
from tests.support import assert_rows, executed_plan, make_df, track_shuffle_records


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 40 + [None] * 20 + ["cold", "unknown"]
    return make_df(spark, "k string", [(key,) for key in keys]).repartition(8)


@pytest.fixture
def dimension(spark):
    return make_df(
        spark, "id string, v int", [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.usefixtures("nothing_is_small")
def test_salted_lookup_matches_plain_join(facts, dimension, how, null_safe):
    join_condition = (
        facts.k.eqNullSafe(dimension.id) if null_safe else facts.k == dimension.id
    )
    actual = lookup(facts, dimension, {"k": "id"}, how, null_safe=null_safe)
    assert_rows(actual, facts.join(dimension, join_condition, how).drop("id"))


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_keys_match_across_integer_widths(spark):
    int_keys = make_df(spark, "k int", [(7,)] * 40).repartition(8)
    actual = lookup(
        int_keys, make_df(spark, "k long, v string", [(7, "x"), (2**40, "y")]), ["k"]
    )
    assert_rows(actual, [(7, "x")] * 40)


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(0, 24_000, numPartitions=8).select(key.alias("k"))
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        BROADCAST_BYTES: 0,
        HOT_KEY_ROWS: 1000,
    }
    with overridden(spark, shuffle_join_conf):
        joined = lookup(
            skewed_df, spark.range(24_000).withColumn("v", F.lit(1)), {"k": "id"}
        )
        partition_sizes = [
            row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 4


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_is_deterministic_across_task_retries(spark):
    def get_partition_assignments(seed: int):
        # After a shuffle, a retried task sees the same rows in a different order.
        skewed_df = spark.range(0, 400, numPartitions=4).sortWithinPartitions(
            F.rand(seed)
        )
        joined = lookup(
            skewed_df.withColumn("k", F.col("id") % 2), spark.range(2).toDF("k"), ["k"]
        )
        return joined.select("id", F.spark_partition_id())

    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        assert_rows(get_partition_assignments(1), get_partition_assignments(2))


def test_dimension_is_broadcast_only_within_size_limit(spark, facts, dimension):
    size = measure_bytes(dimension)
    for limit, expected in [(size, True), (size - 1, False)]:
        with overridden(
            spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": 0}
        ):
            plan = executed_plan(lookup(facts, dimension, {"k": "id"}))
        assert ("BroadcastHashJoin" in plan) == expected


def test_left_join_keeps_both_keys_and_suffixes_only_overlapping_columns(spark):
    left = make_df(
        spark, "id int, ref string, note string", [(1, "a", "l"), (2, None, "l")]
    )
    right = make_df(spark, "id string, note string, size int", [("a", "r", 5)])
    joined = left_join(left, right, "ref", "id", suffixes=("", "_r"), indicator="match")
    assert joined.columns == ["id", "ref", "note", "id_r", "note_r", "size", "match"]
    assert_rows(
        joined,
        [
            (1, "a", "l", "a", "r", 5, "both"),
            (2, None, "l", None, None, None, "left_only"),
        ],
    )


@pytest.mark.parametrize(
    ("repeated", "named"), [("unused", "'unused'"), (None, "null")]
)
def test_duplicate_right_key_raises_even_if_unmatched(
    facts, dimension, repeated, named
):
    duplicated_df = dimension.union(dimension.filter(F.col("id").eqNullSafe(repeated)))
    with pytest.raises(
        DuplicateKeyError, match=f"id repeats in people, for example: {named}"
    ):
        left_join(facts, duplicated_df, "k", "id", right_name="people")


def test_audit_reports_fan_out_of_unvalidated_join(facts, dimension):
    duplicated_df = dimension.union(dimension)
    joined = left_join(facts, duplicated_df, "k", "id", validate=False)
    assert joined.count() == 103
    assert_rows(
        audit_left_join(facts, duplicated_df, "k", "id"),
        [(62, 103, 41, 20, 1, 2100 / 62)],
    )


def test_reconcile_applies_tolerances_and_matches_null_keys(spark):
    ddl = "k string, cost decimal(6,2)"
    base_cost = Decimal("1.00")
    before = make_df(
        spark,
        ddl,
        [(key, base_cost) for key in ["cent", "more", "nulled", "gone", None]],
    )
    changes = {
        "cent": Decimal("1.01"),
        "more": Decimal("1.02"),
        "nulled": None,
        "new": base_cost,
    }
    after = make_df(spark, ddl, [*changes.items(), (None, base_cost)])
    assert_rows(
        reconcile(before, after, ["k"], {"cost": Decimal("0.01")}).select(
            "k", "verdict"
        ),
        [
            ("more", "different"),
            ("nulled", "different"),
            ("gone", "missing"),
            ("new", "extra"),
        ],
    )


def test_fingerprint_ignores_order_but_not_content(facts):
    assert fingerprint(facts) == fingerprint(facts.orderBy("k"))
    assert fingerprint(facts) != fingerprint(facts.replace("cold", "cool"))


def test_only_differing_buckets_are_compared_row_by_row(spark):
    before = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id", "int(id % 7) AS v"
    )
    after = spark.range(1, 50_001, numPartitions=2).selectExpr(
        "id", "if(id = 9, -1, id % 7) AS v"
    )
    with track_shuffle_records(spark) as n_shuffled:
        actual = reconcile(before, after, ["id"], n_buckets=512).collect()
    assert n_shuffled() < 4000
    expected = [
        (0, "missing", 0, None),
        (9, "different", 2, -1),
        (50_000, "extra", None, 6),
    ]
    assert_rows(actual, expected)
    with overridden(spark, {BROADCAST_BYTES: 0}):
        assert_rows(reconcile(before, after, ["id"]), expected)


@pytest.mark.parametrize(
    "values",
    [
        ("array(1, NULL) AS a", "array(NULL, 1) AS a"),
        ("1.00 AS a", "10.0 AS a"),
        ("1 AS a, int(NULL) AS b", "int(NULL) AS a, 1 AS b"),
    ],
)
def test_digests_distinguish_rows_that_collide_under_plain_hash(spark, values):
    before, after = (spark.sql(f"SELECT 1 AS k, {columns}") for columns in values)
    assert_rows(reconcile(before, after, ["k"]).select("verdict"), [("different",)])


def test_tables_without_a_key_are_compared_as_multisets(spark, facts):
    modified_df = facts.replace("cold", "hot").union(
        make_df(spark, "k string", [(None,)] * 2)
    )
    assert_rows(
        unmatched_rows(facts, modified_df), [("cold", -1), ("hot", 1), (None, 2)]
    )


def test_prefilter_reduces_shuffle_when_keys_exceed_broadcast_limit(spark):
    df = spark.range(100_000).selectExpr(
        "sha1(string(id)) AS k", "int(id % 3) AS n", "id"
    )
    keys = spark.range(0, 100_000, 50).selectExpr(
        "sha1(string(id)) AS k", "id % 3 AS n"
    )
    with overridden(
        spark, {BROADCAST_BYTES: 8000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            measure_bytes(keys)
            > 20 * 8000
            > 20 * measure_bytes(KeyFilter.of(keys)._blocks)
        )
        with track_shuffle_records(spark) as n_shuffled:
            matched = (
                build_join_prefilter(keys)(df)
                .join(keys, keys.columns)
                .select("id")
                .collect()
            )
            unmatched_stats = (
                anti_join_keys(df, keys)
                .agg(F.count("*"), F.min(F.col("id") % 50))
                .first()
            )
    assert n_shuffled() < 10_000
    assert_rows(matched, spark.range(0, 100_000, 50))
    assert tuple(unmatched_stats) == (98_000, 1)


def test_non_selective_key_filter_is_not_built(spark):
    with overridden(spark, {BROADCAST_BYTES: 200}):
        assert KeyFilter.of(spark.range(1000)) is None
        assert_rows(
            anti_join_keys(spark.range(998, 1002), spark.range(1000)),
            [(1000,), (1001,)],
        )
