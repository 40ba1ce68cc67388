"""Tests that streams tailing CSV files deliver each appended record exactly once.

All records are synthetic.
"""

import gzip
import threading
import time
from pathlib import Path

import pytest

from chartloom.plans.exports import chunked_code_stats
from chartloom.schemas import OBSERVATIONS
from chartloom.session import overridden
from chartloom.sources import text_files
from chartloom.sources.export import MULTILINE_CSV
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.store import JobOutputs
from chartloom.streaming import arrivals, growth
from chartloom.streaming.growth import FOLLOW_APPENDS
from chartloom.streaming.landing import stream_ingest_observations
from chartloom.streaming.ledger import SourceChangedError
from chartloom.streaming.statistics import stream_code_stats
from tests.support import assert_rows, pad_missing_columns

pytestmark = pytest.mark.filterwarnings("ignore:Line .* waits for its record to end")


@pytest.fixture(autouse=True)
def following(spark):
    with overridden(spark, {FOLLOW_APPENDS: True}):
        yield


def append(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content.encode() if isinstance(content, str) else content)


def tail_files(spark, base_dir: Path, after_batch=lambda records: None) -> list[tuple]:
    """Run the stream once over ``in`` and return each record's batch ID, line number and value."""
    records = []

    def collect_batch(export, batch_id: int) -> None:
        rows = export.records({"value": "VALUE"}).collect()
        records.extend(sorted((batch_id, row.line_no, row.value) for row in rows))
        after_batch(records)

    stream = arrivals.MicroBatchStream(
        JobOutputs(spark, str(base_dir / "out")), "followed"
    )
    stream.for_new_csv(str(base_dir / "in"), collect_batch, numbered=True)
    return records


def observation_lines(*lines: str) -> list[str]:
    return [f"{line}\n" for line in pad_missing_columns(OBSERVATIONS, list(lines))]


def test_streaming_totals_over_growing_file_match_batch_totals(spark, tmp_path):
    lines = observation_lines("CODE,VALUE", "bp,110", "bp,130", "bp,210", "hr,60")
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))
    append(tmp_path / "observations.csv", "".join(lines[:3]))
    assert_rows(stream_code_stats(*job_args), [("bp", 2, 240.0, 120.0)])
    append(tmp_path / "observations.csv", "".join(lines[3:]))
    expected = [("bp", 3, 450.0, 150.0), ("hr", 1, 60.0, 60.0)]
    for _ in range(2):
        assert_rows(stream_code_stats(*job_args), expected)
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
    assert_rows(chunked_code_stats(spark, str(tmp_path)), expected)
    with overridden(spark, {FOLLOW_APPENDS: False}), pytest.raises(SourceChangedError):
        stream_code_stats(*job_args)


def test_appended_records_are_quarantined_with_source_line_numbers(spark, tmp_path):
    lines = observation_lines("CODE,VALUE", "bp,110", "bp,130", "bp,999,surplus")
    for chunk in (lines[:2], lines[2:]):
        append(tmp_path / "observations" / "a [1] 5%.csv", "".join(chunk))
        report = stream_ingest_observations(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(report.select("n_accepted", "n_rejected"), [(2, 1)])
    loaded = LoadedTable(JobOutputs(spark, str(tmp_path / "out")), OBSERVATIONS)
    assert_rows(loaded.quarantined().select("line_no"), [(4,)])


def test_partial_line_is_deferred_until_terminated(spark, tmp_path):
    path = tmp_path / "in" / "a.csv"
    multibyte_char = "é".encode()
    append(path, "")
    assert tail_files(spark, tmp_path) == []
    append(path, "\ufeffCODE,VAL")
    with pytest.warns(UserWarning, match="Line 1 of .*a.csv waits"):
        assert tail_files(spark, tmp_path) == []
    append(path, b"UE\r\nbp,110\r\n\r\nbp,caf" + multibyte_char[:1])
    assert tail_files(spark, tmp_path) == [(2, 2, "110")]
    append(path, multibyte_char[1:] + b"\r\n")
    assert tail_files(spark, tmp_path) == [(3, 4, "café")]
    progress = JobOutputs(spark, str(tmp_path / "out")).read(
        "followed_progress", ["file_id"]
    )
    assert_rows(progress.select("n_lines", "has_open_end"), [(4, False)])


def test_line_split_by_concurrent_append_is_delivered_intact(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "in" / "a.csv"
    append(path, "VALUE\n1\n23")

    def append_then_open(*args) -> text_files.TextFiles:
        # Simulate what a reader sees if it hits EOF just before the writer appends more data.
        append(path, "\n45\n")
        return text_files.TextFiles(*args)

    with monkeypatch.context() as patch:
        patch.setattr(growth, "TextFiles", append_then_open)
        assert tail_files(spark, tmp_path) == [(0, 2, "1")]
    path.write_text("VALUE\n1\n2345\n")
    assert tail_files(spark, tmp_path) == [(1, 3, "2345")]


def test_multiline_record_is_deferred_until_closing_quote(spark, tmp_path):
    with overridden(spark, {MULTILINE_CSV: True}):
        append(tmp_path / "in" / "a.csv", 'VALUE\n"a\nb"\n"c\r\nd"')
        assert tail_files(spark, tmp_path) == [(0, 2, "a\nb")]
        append(tmp_path / "in" / "a.csv", '"e"\r\nf\n')
        assert tail_files(spark, tmp_path) == [(1, 4, 'c\r\nd"e'), (1, 6, "f")]


def test_failed_batch_is_replayed_unchanged_after_append(spark, tmp_path):
    append(tmp_path / "in" / "a.csv", "VALUE\n1\n2")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        tail_files(spark, tmp_path, lambda _: 1 / 0)
    append(tmp_path / "in" / "a.csv", "0\n3\n")
    assert tail_files(spark, tmp_path) == [(0, 2, "1"), (1, 3, "20"), (1, 4, "3")]


def test_modifying_processed_lines_raises_until_reverted(spark, tmp_path):
    path = tmp_path / "in" / "a.csv"
    append(path, "VALUE\n1\n2\n")
    tail_files(spark, tmp_path)
    for modified_content in ("VALUE\n2\n1\n3\n", "VALUE\n1\n"):
        path.write_text(modified_content)
        with pytest.raises(SourceChangedError, match="a.csv has changed"):
            tail_files(spark, tmp_path)
    path.write_text("VALUE\n1\n2\n3\n")
    assert tail_files(spark, tmp_path) == [(1, 4, "3")]


def test_backlog_is_drained_and_processed_files_can_be_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "MAX_FILES_PER_DELIVERY", 1)
    append(tmp_path / "in" / "a.csv", "CODE,VALUE\nbp,1\n")
    append(tmp_path / "in" / "b.csv.gz", gzip.compress(b"VALUE,CODE\n2,bp\n"))
    assert tail_files(spark, tmp_path) == [(0, 2, "1"), (1, 2, "2")]
    (tmp_path / "in" / "a.csv").unlink()
    append(tmp_path / "in" / "b.csv.gz", gzip.compress(b"3,bp\n"))
    assert tail_files(spark, tmp_path) == [(2, 3, "3")]


def test_long_running_stream_keeps_up_with_concurrent_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "MIN_SPLIT_BYTES", 2_000)
    path = tmp_path / "in" / "a.csv"
    last_line_no = 2_000
    content = "VALUE\n" + "".join(
        f"{line_no}\n" for line_no in range(2, last_line_no + 1)
    )
    append(path, "")

    def write_chunks() -> None:
        for start in range(0, len(content), 7):
            append(path, content[start : start + 7])
            time.sleep(0.004)

    def stop_at_last_line(records: list[tuple]) -> None:
        if records[-1][1] == last_line_no:
            received.extend(record[1:] for record in records)
            raise InterruptedError

    threading.Thread(target=write_chunks).start()
    received = []
    trigger_override = overridden(
        spark, {arrivals.TRIGGER_INTERVAL: "100 milliseconds"}
    )
    with trigger_override, pytest.raises(Exception, match="InterruptedError"):
        tail_files(spark, tmp_path, stop_at_last_line)
    assert received == [(n, str(n)) for n in range(2, last_line_no + 1)]
