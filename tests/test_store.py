"""Test stored tables and scratch directory management."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartloom import filesystem, workspace
from chartloom.catalog import jobs
from chartloom.session import overridden
from chartloom.sources import store
from chartloom.sources.store import StoredTable
from tests.support import assert_rows, executed_plan, make_df

KEY_VALUE_SCHEMA = "k string, v int"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_col = F.when(F.col("id") == 7, F.raise_error("task lost")).otherwise(0)
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(0, 8, numPartitions=8).select(
                F.lit("b").alias("k"), failing_col
            )
        )
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [("a", 1)])

    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert_rows(table.read(), [("c", 3)])
    assert [Path(path).name[-6:] for path in table.superseded()] == ["1-full", "2-full"]


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name] 5%"))
    for label in ["delivery11", "delivery1", "delivery1"]:
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(label, 1)]), label)
    assert_rows(table.read(), [("delivery11", 1), ("delivery1", 1)])


def test_reads_latest_upsert_before_and_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_WRITES", 3)
    table = StoredTable(spark, str(tmp_path), keys=["k"])
    expected = {"kept": 0, "busy": 0}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    for i in range(1, 5):
        changes = {"busy": i, f"new{i}": i}
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert [commit.number for commit in table.current_commits()] == [1, 5, 6]
    with pytest.raises(ValueError, match="must be opened with its keys"):
        StoredTable(spark, str(tmp_path)).read()
    assert_rows(
        table.read_matching(make_df(spark, KEY_VALUE_SCHEMA, [("busy", 0)])),
        [("busy", 4)],
    )


def test_small_and_empty_upserts_do_not_rewrite_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_WRITES", 5)
    table = StoredTable(spark, str(tmp_path), keys=["k"])
    table.replace(spark.range(20_000).selectExpr("sha1(string(id)) AS k", "-1 AS v"))
    for i in range(40):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(f"k{i % 7}", i)] if i % 2 else [])
        )

    base, *deltas = table.current_commits()
    assert (base.number, base.kind) == (1, "full") and len(deltas) < 5
    assert (
        sum(commit.since == commit.number for commit in table.commits.started()) == 20
    )
    assert_rows(
        table.read().filter("v >= 0"), [(f"k{n % 7}", n) for n in range(27, 40, 2)]
    )
    assert table.read().count() == 20_007


def test_compaction_rewrites_base_when_deltas_are_large(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_WRITES", 2)
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(10))
    for start in (5, 5000):
        table.upsert(spark.range(start, 90_000))
    assert [(commit.number, commit.kind) for commit in table.current_commits()] == [
        (4, "full")
    ]
    assert_rows(table.read(), spark.range(90_000))


def test_read_matching_pushes_down_key_filters(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(5000))
    small_batch_df = spark.range(7, 9)
    large_batch_df = spark.range(1000, 2000)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "In(id, [7,8])" in executed_plan(table.read_matching(small_batch_df))
        assert "LessThanOrEqual(id,1999)" in executed_plan(
            table.read_matching(large_batch_df)
        )
    assert_rows(table.read_matching(large_batch_df), large_batch_df)


def test_commit_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    for number in range(1, 10_151):
        partition_path = (
            f"commit_era={number // 10_000:05d}0000/commit_span={number // 100:07d}00"
        )
        kind = {1: "full", 10_149: "upsert.2"}.get(number, "upsert")
        (
            tmp_path / partition_path / f"commit={number:09d}-{kind}-d{number}/_SUCCESS"
        ).mkdir(parents=True)
    table = StoredTable(spark, str(tmp_path))
    listed_paths = []
    original_find = filesystem.find

    def find_spy(*args):
        listed_paths.extend(paths := original_find(*args))
        return paths

    monkeypatch.setattr(filesystem, "find", find_spy)
    assert table.exists() and table.has("d10150")
    assert [commit.number for commit in table.current_commits()] == [1, 10_149, 10_150]
    assert table.commits.next_commit("append", "").number == 10_151
    assert len(listed_paths) < 500


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = workspace.IterationCheckpoint()
    initial_df = checkpoint.replace(spark.range(3), "state")
    files = [Path(uri.removeprefix("file://")) for uri in initial_df.inputFiles()]
    assert_rows(checkpoint.replace(initial_df.filter("id > 1"), "state"), [(2,)])
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("name", ["column_dictionaries", "daily_vitals"])
def test_job_cleans_up_scratch_after_writing_output(spark, odd_tables, tmp_path, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("*/*"))
    assert jobs()[name](spark, odd_tables, str(tmp_path)).count()
    assert set(checkpoint_dir.glob("*/*")) == scratch_before


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1), "../elsewhere")


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_jobs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "another-job").mkdir()
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    files = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    assert all(file.is_relative_to(checkpoint_dir) and file.exists() for file in files)

    workspace.release_scratch(spark)
    assert not any(file.exists() for file in files)
    assert (checkpoint_dir / "another-job").exists()


def test_scratch_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )
