"""Tests for incrementally updated reports on the joined table. All records are synthetic."""

from pathlib import Path

import pytest

from chartloom.operators.joins import DuplicateKeyError
from chartloom.plans import joined_table
from chartloom.plans.joined_table import JoinedTable, refresh_joined_table
from chartloom.plans.linkage import (
    join_metric_aggregates,
    join_records,
    join_metrics_from_report,
)
from chartloom.schemas import (
    ENCOUNTER_REVISIONS,
    ENCOUNTERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PATIENTS,
)
from chartloom.sources import store
from chartloom.sources.measured import compute_metrics
from chartloom.sources.store import JobOutputs
from tests.support import assert_rows, at, track_records_read, write_table


class DataDirFixture:
    """A data directory seeded with patient ``p`` and encounter ``known``.

    Observations may reference any encounter ID, including null or unknown IDs.
    """

    def __init__(self, spark, data_dir: Path, history: list[str | None]):
        self.outputs = JobOutputs(spark, str(data_dir / "out"))
        self._folder = data_dir
        write_table(data_dir, PATIENTS, [{"id": "p"}])
        write_table(data_dir, ENCOUNTERS, [{"id": "known"}])
        write_table(
            data_dir,
            OBSERVATIONS,
            [{"patient": "p", "encounter": id_} for id_ in history],
        )

    def refresh(self, batch_no: int = 0, cited=(), revised=()):
        """Overwrite the feed and revisions using the given encounter IDs, then run the job."""
        timestamp = at("2025-01-01T00:00:00")
        batch = [
            {"batch_no": batch_no, "received_at": timestamp, "encounter": id_}
            for id_ in cited
        ]
        revisions = [
            {"revision_id": batch_no, "exported_at": timestamp, "id": id_}
            for id_ in revised
        ]
        write_table(self._folder, OBSERVATION_FEED, batch)
        write_table(self._folder, ENCOUNTER_REVISIONS, revisions)
        return refresh_joined_table(
            self.outputs.spark, str(self._folder), self.outputs.path
        )

    def report(self, refresh_no: int) -> list:
        return (
            self.outputs.read("refresh_report")
            .filter(f"refresh_no = {refresh_no}")
            .collect()
        )


@pytest.mark.parametrize("max_writes", [16, 1])
def test_refresh_does_not_double_count_rewritten_rows(
    spark, tmp_path, monkeypatch, max_writes
):
    monkeypatch.setattr(store, "MAX_PENDING_WRITES", max_writes)
    dataset = DataDirFixture(spark, tmp_path, ["known", "late", "late", "never", None])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(joined_table, "_updated", lambda *_: 1 / 0)
        dataset.refresh(1, cited=["late", None], revised=["late"])
    joined_df = dataset.refresh(2, cited=["known"], revised=["late"])

    first_row, _ = report = dataset.report(1)
    assert join_metrics_from_report(report) == compute_metrics(
        joined_df, join_metric_aggregates()
    )
    assert (first_row.rows_before, first_row.n_delivered, first_row.n_corrected) == (
        5,
        3,
        2,
    )
    assert_rows(dataset.outputs.read("joined_batches"), [(1, 2, 1), (2, 1, 1)])


def test_new_batch_is_appended_and_reported_without_scanning_history(spark, tmp_path):
    dataset = DataDirFixture(spark, tmp_path, ["known"] * 5_000)
    dataset.refresh()
    with track_records_read(spark) as n_read:
        joined_df = dataset.refresh(1, cited=["known", "never"])
    assert n_read() < 500
    assert join_metrics_from_report(dataset.report(2)) == compute_metrics(
        joined_df, join_metric_aggregates()
    )


@pytest.mark.parametrize(
    ("spoil", "error"),
    [
        (lambda df: df.limit(1), RuntimeError),
        (lambda df: df.union(df), DuplicateKeyError),
    ],
)
def test_refresh_fails_when_rows_are_dropped_or_duplicated(
    spark, tmp_path, monkeypatch, spoil, error
):
    dataset = DataDirFixture(spark, tmp_path, ["known"])
    JoinedTable(dataset.outputs).start_from(str(tmp_path))
    monkeypatch.setattr(
        joined_table, "join_records", lambda records: spoil(join_records(records))
    )
    with pytest.raises(error, match="gained or lost|refreshed rows"):
        dataset.refresh(1, cited=["known", "never"])
    assert not dataset.report(1)
