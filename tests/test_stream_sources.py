"""Test that streams either ingest new rows or raise a descriptive error for every source format.

All records are synthetic.
"""

import os
import shutil
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from chartloom.plans.exports import chunked_code_stats
from chartloom.plans.ingestion import ingest_observations
from chartloom.schemas import OBSERVATIONS
from chartloom.session import overridden
from chartloom.sources import text_files
from chartloom.sources.folder import read_table
from chartloom.sources.store import JobOutputs
from chartloom.streaming import arrivals, ledger
from chartloom.streaming.landing import stream_ingest_observations
from chartloom.streaming.ledger import SourceChangedError
from chartloom.streaming.statistics import stream_code_stats
from tests.support import (
    assert_rows,
    pad_missing_columns,
    write_archive,
    write_csv_file,
    write_table,
)

FIRST = ["CODE,VALUE", "bp,110", "bp,120", "bp,130"]
SECOND_FILE_LINES = ["VALUE,CODE", "190,bp", "200,bp", "210,bp"]
AFTER_FIRST = [("bp", 3, 360.0, 120.0)]
AFTER_BOTH = [("bp", 6, 960.0, 160.0)]


def land_file(folder: Path, name: str, lines: list[str]) -> None:
    write_csv_file(folder / "observations" / name, OBSERVATIONS, lines)


def write_as_archive(folder: Path, *files: list[str]) -> None:
    padded_files = (pad_missing_columns(OBSERVATIONS, lines) for lines in files)
    write_archive(folder, OBSERVATIONS, dict(enumerate(padded_files)))


def write_as_csv_file(folder: Path, lines: list[str]) -> None:
    write_csv_file(folder / "observations.csv", OBSERVATIONS, lines)


def write_as_parquet_file(folder: Path, lines: list[str]) -> None:
    rows = (dict(zip(["code", "value_text"], line.split(","))) for line in lines[1:])
    write_table(folder, OBSERVATIONS, rows)


def land_csv(folder: Path, name: str, lines: list[str]) -> Path:
    land_file(folder, name, lines)
    return folder / "observations" / name


def land_parquet(folder: Path, name: str, lines: list[str]) -> Path:
    rows = (dict(zip(["code", "value_text"], line.split(","))) for line in lines[1:])
    write_table(folder, OBSERVATIONS, rows, name)
    return folder / "observations.parquet" / name


def run_stream(
    spark, folder: Path, process_batch=lambda batch_df, batch_id: None
) -> None:
    stream = arrivals.MicroBatchStream(
        JobOutputs(spark, str(folder / "out")), "watched"
    )
    stream.for_new_rows(str(folder), OBSERVATIONS, ["code", "units"], process_batch)


def test_streams_new_csv_files_and_cleans_up_scratch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "FEW_FILES", 0)
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("*/*"))
    land_file(tmp_path, "a.csv", FIRST)
    assert_rows(stream_code_stats(*job_args), AFTER_FIRST)
    land_file(tmp_path, "b.csv", SECOND_FILE_LINES)
    assert_rows(stream_code_stats(*job_args), AFTER_BOTH)
    assert set(checkpoint_dir.glob("*/*")) == scratch_before
    assert_rows(chunked_code_stats(spark, str(tmp_path)), AFTER_BOTH)

    land_file(tmp_path, "c.csv", ["DATE", "yesterday"])
    with pytest.raises(Exception, match="1 records of observations don't fit"):
        stream_code_stats(*job_args)


@pytest.mark.parametrize(
    "write", [write_as_archive, write_as_csv_file, write_as_parquet_file]
)
def test_rejects_modified_single_file_source(spark, tmp_path, write):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    write(tmp_path, FIRST)
    assert_rows(stream_code_stats(*job_args), AFTER_FIRST)
    write(tmp_path, [*FIRST, "bp,140"])
    with pytest.raises(
        SourceChangedError, match="has changed since the stream read it"
    ):
        stream_code_stats(*job_args)


def test_stream_reads_table_written_by_another_stream(spark, tmp_path):
    ingested_dir = str(tmp_path / "loaded")
    output_dir = str(tmp_path / "out")
    land_file(tmp_path, "a.csv", [*FIRST, "bp,999,surplus"])
    stream_ingest_observations(spark, str(tmp_path), ingested_dir)
    assert_rows(stream_code_stats(spark, ingested_dir, output_dir), AFTER_FIRST)

    (committed_dir,) = Path(ingested_dir).glob("observations/*/*/commit=*")
    uncommitted_dir = committed_dir.with_name("commit=000000002-append")
    shutil.copytree(
        committed_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    land_file(tmp_path, "b.csv", SECOND_FILE_LINES)
    stream_ingest_observations(spark, str(tmp_path), ingested_dir)
    assert_rows(stream_code_stats(spark, ingested_dir, output_dir), AFTER_BOTH)

    ingest_observations(spark, str(tmp_path), ingested_dir)
    with pytest.raises(SourceChangedError):
        stream_code_stats(spark, ingested_dir, output_dir)
    assert_rows(
        stream_code_stats(spark, ingested_dir, str(tmp_path / "anew")), AFTER_BOTH
    )


def test_ingests_new_archive_files_preserving_carriage_returns(spark, tmp_path):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    write_as_archive(tmp_path, FIRST)
    stream_ingest_observations(*job_args)

    new_file_lines = ["VALUE", '"one\rline"']
    write_as_archive(tmp_path, FIRST, new_file_lines)
    report_df = stream_ingest_observations(*job_args)
    assert_rows(
        report_df.select("file_id", "n_accepted", "n_rejected"), [(0, 3, 0), (1, 1, 0)]
    )
    values_df = read_table(spark, str(tmp_path / "out"), OBSERVATIONS).select(
        "value_text"
    )
    assert_rows(values_df, [("110",), ("120",), ("130",), ("one\rline",)])

    write_as_archive(tmp_path, [*FIRST, "bp,140"], new_file_lines)
    with pytest.raises(SourceChangedError, match="File 0 of the archive"):
        stream_ingest_observations(*job_args)


@pytest.mark.parametrize("put", [land_csv, land_parquet])
def test_rejects_file_that_grows_after_being_read(spark, tmp_path, put):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    put(tmp_path, "a [1] 5%", FIRST)
    assert_rows(stream_code_stats(*job_args), AFTER_FIRST)
    put(tmp_path, "a [1] 5%", [*FIRST, "bp,140"])
    put(tmp_path, "b", FIRST)
    with pytest.raises(SourceChangedError, match=r"a \[1\] 5% has changed"):
        stream_code_stats(*job_args)
    assert_rows(
        JobOutputs(spark, str(tmp_path / "out")).read("live_code_stats"), AFTER_FIRST
    )


@pytest.mark.parametrize("put", [land_csv, land_parquet])
def test_detects_same_size_file_rewrite_during_read(spark, tmp_path, put):
    path = put(tmp_path, "a", FIRST)
    os.utime(path, (86_400, 86_400))
    original_size = path.stat().st_size
    for _ in range(2):
        with pytest.raises(SourceChangedError):
            run_stream(
                spark,
                tmp_path,
                lambda *_: put(tmp_path, "a", [*FIRST[:2], "bp,121", FIRST[3]]),
            )
    assert path.stat().st_size == original_size


def test_detects_data_written_to_previously_empty_file(spark, tmp_path):
    land_csv(tmp_path, "a", FIRST).write_text("")
    run_stream(spark, tmp_path)
    land_csv(tmp_path, "a", FIRST)
    with pytest.raises(SourceChangedError):
        run_stream(spark, tmp_path)


def test_waits_for_or_defers_partially_written_file(spark, tmp_path, monkeypatch):
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    path = land_csv(tmp_path, "a.csv", [*FIRST, "bp,190", "bp,200", "bp,210"])
    content = path.read_bytes()
    path.write_bytes(content[:-40])

    def write_next_chunk(_seconds: float) -> None:
        if (size := path.stat().st_size) < len(content):
            path.write_bytes(content[: size + 10])

    monkeypatch.setattr(ledger, "time", SimpleNamespace(sleep=write_next_chunk))
    monkeypatch.setattr(ledger, "MAX_WAITS", 3)
    with overridden(spark, {ledger.SETTLE_SECONDS: 30}):
        with pytest.raises(Exception, match="still being written"):
            stream_code_stats(*job_args)
        assert_rows(stream_code_stats(*job_args), AFTER_BOTH)
        land_csv(tmp_path, "a.csv", FIRST)
        with pytest.raises(SourceChangedError):
            stream_code_stats(*job_args)


def test_reads_partitioned_source_and_allows_deleting_processed_files(spark, tmp_path):
    collected_rows = []
    first_path = land_parquet(tmp_path, "units=kg/a", FIRST[:2])
    run_stream(
        spark, tmp_path, lambda batch_df, _: collected_rows.extend(batch_df.collect())
    )
    first_path.unlink()
    land_parquet(tmp_path, "units=lb/b", FIRST[:2])
    run_stream(
        spark, tmp_path, lambda batch_df, _: collected_rows.extend(batch_df.collect())
    )
    assert_rows(collected_rows, [("bp", "kg"), ("bp", "lb")])


def test_long_running_stream_detects_source_change_while_idle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "AUDIT_SECONDS", 1)
    land_parquet(tmp_path, "a", FIRST)

    def modify_source_when_idle() -> None:
        for query in spark.streams.active:
            query.processAllAvailable()
        land_parquet(tmp_path, "a", FIRST * 2)

    trigger_override = overridden(
        spark, {arrivals.TRIGGER_INTERVAL: "100 milliseconds"}
    )
    with trigger_override, pytest.raises(SourceChangedError):
        run_stream(
            spark,
            tmp_path,
            lambda *_: threading.Thread(target=modify_source_when_idle).start(),
        )
    assert not spark.streams.active
