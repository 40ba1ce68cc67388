"""Tests that incremental and streaming jobs stay correct across batching, replays and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartloom.catalog import jobs, expected_sql
from chartloom.schemas import ENCOUNTER_REVISIONS, OBSERVATION_FEED, OBSERVATIONS, Table
from chartloom.session import overridden
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.store import JobOutputs, StoredTable
from chartloom.streaming.arrivals import TRIGGER_INTERVAL
from chartloom.streaming.landing import stream_ingest_observations
from chartloom.streaming.statistics import stream_code_stats
from tests.support import (
    assert_matches_sql,
    assert_rows,
    query,
    sql_result,
    write_table,
)


class ArrivingTable:
    """A copy of a data directory in which one table's files arrive incrementally."""

    def __init__(self, source: str, data_dir: Path, table: Table):
        file_name = f"{table.name}.parquet"
        shutil.copytree(source, data_dir, ignore=shutil.ignore_patterns(file_name))
        self.data_dir = str(data_dir)
        self._table = table
        self._waiting = pq.read_table(Path(source) / file_name).to_pylist()

    def deliver(self, predicate=lambda row: True) -> None:
        part_name = f"from-{len(self._waiting)}.parquet"
        write_table(
            Path(self.data_dir),
            self._table,
            filter(predicate, self._waiting),
            part_name,
        )
        self._waiting = [row for row in self._waiting if not predicate(row)]


@contextmanager
def stopped_after_the_next_write():
    """Inject a worst-case failure: after the next table write, before other state is updated."""
    original_write = StoredTable._write

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(StoredTable, "_write", write_then_fail)
        yield


@pytest.mark.parametrize(
    "name",
    [
        "append_observation_feed",
        "merge_code_stats",
        "upsert_daily_vitals",
        "extend_dictionaries",
    ],
)
def test_batches_are_applied_exactly_once_without_rereading_history(
    spark, odd_tables, tmp_path, name
):
    feed = ArrivingTable(odd_tables, tmp_path / "data", OBSERVATION_FEED)
    job_args = spark, feed.data_dir, str(tmp_path / "out")
    feed.deliver(lambda row: row["batch_no"] <= 2)
    jobs()[name](*job_args)

    write_table(tmp_path / "data", OBSERVATIONS, [])
    feed.deliver()
    with stopped_after_the_next_write():
        jobs()[name](*job_args)
    assert_matches_sql(jobs()[name](*job_args), odd_tables, name)


def test_upsert_is_idempotent_and_handles_out_of_order_revisions(
    spark, odd_tables, tmp_path
):
    revisions = ArrivingTable(odd_tables, tmp_path / "data", ENCOUNTER_REVISIONS)
    upsert = jobs()["upsert_encounters"]
    output_dir = str(tmp_path / "out")
    revisions.deliver(lambda row: row["revision_id"] % 2)
    upsert(spark, revisions.data_dir, output_dir)
    revisions.deliver()
    upsert(spark, revisions.data_dir, output_dir)

    assert_matches_sql(
        upsert(spark, revisions.data_dir, output_dir), odd_tables, "upsert_encounters"
    )
    commits = (
        JobOutputs(spark, output_dir).table("current_encounters").current_commits()
    )
    assert [commit.kind for commit in commits] == ["full", "upsert", "upsert"]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_code_stats", OBSERVATIONS),
        ("stream_daily_vitals", OBSERVATION_FEED),
        ("stream_quality_monitor", OBSERVATION_FEED),
        ("stream_systolic_cohort", OBSERVATION_FEED),
    ],
)
def test_micro_batch_replay_is_idempotent(spark, odd_tables, tmp_path, name, table):
    source = ArrivingTable(odd_tables, tmp_path / "data", table)
    job_args = spark, source.data_dir, str(tmp_path / "out")
    source.deliver(lambda row: row["units"] == "kg")
    jobs()[name](*job_args)

    source.deliver()
    with stopped_after_the_next_write():
        jobs()[name](*job_args)
    assert_matches_sql(jobs()[name](*job_args), odd_tables, name)


def test_readings_resent_after_restart_do_not_duplicate_alerts(
    spark, odd_tables, tmp_path
):
    name = "stream_implausible_alerts"
    feed = ArrivingTable(odd_tables, tmp_path / "data", OBSERVATION_FEED)
    feed.deliver(lambda row: row["batch_no"] <= 2)
    jobs()[name](spark, feed.data_dir, str(tmp_path / "out"))

    full_feed_path = Path(odd_tables) / "observation_feed.parquet"
    shutil.copy(
        full_feed_path, tmp_path / "data" / full_feed_path.name / "resent.parquet"
    )
    assert_matches_sql(
        jobs()[name](spark, feed.data_dir, str(tmp_path / "out")), odd_tables, name
    )


def test_single_file_is_replayed_as_multiple_batches_only_once(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        result = stream_code_stats(spark, odd_tables, str(tmp_path))
    assert len(list(tmp_path.glob("live_code_stats/**/_SUCCESS"))) == 3
    assert_matches_sql(result, odd_tables, "stream_code_stats")


def test_stream_with_trigger_interval_runs_until_stopped(spark, odd_tables, tmp_path):
    source = ArrivingTable(odd_tables, tmp_path / "data", OBSERVATIONS)
    source.deliver(lambda row: row["units"] == "kg")
    with overridden(
        spark, {TRIGGER_INTERVAL: "100 milliseconds"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_code_stats, spark, source.data_dir, str(tmp_path / "out")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        for streaming_query in spark.streams.active:
            streaming_query.processAllAvailable()
            source.deliver()
            streaming_query.processAllAvailable()
            streaming_query.stop()
    assert_matches_sql(future.result(), odd_tables, "stream_code_stats")


def test_each_landed_file_is_loaded_once_even_with_an_old_timestamp(
    spark, odd_tables, tmp_path
):
    landing_dir = tmp_path / "observations"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert stream_ingest_observations(spark, str(tmp_path), output_dir).isEmpty()

    def write_landing_file(file_id: int) -> Path:
        sql = f"SELECT line_text FROM observations_csv WHERE file_id = {file_id} ORDER BY line_no"
        path = landing_dir / f"site {file_id} [100%].csv"
        path.write_text("\n".join(query(odd_tables, sql)["line_text"].to_pylist()))
        return path

    write_landing_file(-4)
    write_landing_file(7)
    with stopped_after_the_next_write():
        stream_ingest_observations(spark, str(tmp_path), output_dir)
    os.utime(write_landing_file(30), (86_400, 86_400))
    report = stream_ingest_observations(spark, str(tmp_path), output_dir)

    expected = query(odd_tables, expected_sql("stream_ingest_observations"))
    assert_rows(report.drop("file_id"), expected.drop_columns("file_id"))
    loaded_table = LoadedTable(JobOutputs(spark, output_dir), OBSERVATIONS)
    assert_matches_sql(loaded_table.accepted(), odd_tables, "ingest_observations")


def test_joined_table_refresh_handles_out_of_order_batches_and_failures(
    spark, odd_tables, tmp_path
):
    feed = ArrivingTable(odd_tables, tmp_path / "data", OBSERVATION_FEED)
    all_revisions = pq.read_table(
        f"{odd_tables}/encounter_revisions.parquet"
    ).to_pylist()
    outputs = JobOutputs(spark, str(tmp_path / "out"))

    def refresh(revisions: list[dict]):
        write_table(tmp_path / "data", ENCOUNTER_REVISIONS, revisions)
        return jobs()["refresh_joined_table"](spark, feed.data_dir, outputs.path)

    feed.deliver(lambda row: row["batch_no"] > 2)
    refresh(all_revisions[::2])
    write_table(tmp_path / "data", OBSERVATIONS, [])
    feed.deliver()
    # Fail once after the encounter revisions are applied, then again before the report is written.
    for revisions in (all_revisions[1::2], []):
        with stopped_after_the_next_write():
            refresh(revisions)
    refresh([])
    assert_matches_sql(refresh(all_revisions), odd_tables, "refresh_joined_table")

    commits = outputs.table("current_joined").current_commits()
    assert [commit.kind for commit in commits] == ["full", "upsert", "upsert"]
    report = outputs.read("refresh_report").filter(
        "join_name = 'observations_encounters'"
    )
    initial_load, first_refresh, second_refresh = report.orderBy("refresh_no").collect()
    expected = sql_result(odd_tables, "refresh_joined_table")
    assert (
        initial_load.rows_after
        == first_refresh.rows_before
        == expected.batch_no.isna().sum()
    )
    assert (second_refresh.rows_before, second_refresh.rows_after) == (
        first_refresh.rows_after,
        len(expected),
    )
    assert second_refresh.n_unmatched == (expected.merge_obs_enc == "left_only").sum()
    assert second_refresh.n_delivered == (expected.batch_no <= 2).sum()
    assert 0 < second_refresh.n_corrected < expected.revision_id.notna().sum()
