"""Track the files a stream has read from a watched directory to detect later changes.

Spark's file source tracks processed files only by name and never rereads them, so rows appended
to a processed file would be silently missing from the results.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartloom import filesystem
from chartloom.operators.frames import empty_frame
from chartloom.operators.reconcile import fingerprint
from chartloom.sources.store import JobOutputs

FILE_STATE_COLUMNS = ["path", "length", "modificationTime"]

# Session setting for how long a batch's files must remain unchanged before they are read.
SETTLE_SECONDS = "spark.chartloom.settleSeconds"
# A batch whose files are still changing after this many waits is deferred to the next run.
MAX_WAITS = 120


class SourceChangedError(RuntimeError):
    """Previously processed source data changed, so results cannot be updated incrementally."""

    def __init__(self, source: str):
        super().__init__(
            f"{source} has changed since the stream read it. Start over with a new output folder, "
            "and deliver further rows as further files in a folder, each moved there once whole."
        )


def list_file_states(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    """List the non-empty files that currently match ``patterns``, without opening them.

    ``FILE_STATE_COLUMNS`` are refreshed whenever the DataFrame is evaluated, and files deleted
    since the listing are skipped.
    """
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    return spark.read.load(patterns, format="binaryFile", **options).select(
        *FILE_STATE_COLUMNS
    )


def wait_until_stable(files: DataFrame, seconds: float) -> bool:
    """Return whether the files stay unchanged for ``seconds`` within ``MAX_WAITS`` attempts.

    Successive snapshots of a ``list_file_states`` result are compared, so clock skew between the
    driver and storage does not matter.
    """
    current = fingerprint(files)
    for _ in range(MAX_WAITS):
        time.sleep(seconds)
        previous, current = current, fingerprint(files)
        if current == previous:
            return True
    return False


class FileLedger:
    """A stored table of each file's length and modification time when it was read.

    A file may be deleted once it has been read. Any other change raises ``SourceChangedError``.
    """

    def __init__(self, outputs: JobOutputs, name: str, pattern: str):
        self._spark = outputs.spark
        self._table = outputs.table(f"{name}_files", sorted_by="path")
        self._pattern = pattern

    def present_files(self) -> DataFrame:
        """Return ``list_file_states`` for the watched directory."""
        return list_file_states(self._spark, self._pattern)

    @contextmanager
    def reading(self, paths: list[str], label: str) -> Iterator[None]:
        """Record a batch's files and verify that they do not change while being read.

        A batch replayed after a failure is validated against its original entries. With
        ``SETTLE_SECONDS``, this waits for files that are still being copied. If they keep changing,
        ``TimeoutError`` is raised before any are recorded, so a later run can process them.
        """
        files = list_file_states(
            self._spark, list(map(filesystem.literal_pattern, paths))
        )
        seconds = float(self._spark.conf.get(SETTLE_SECONDS, "0"))
        if seconds and not wait_until_stable(files, seconds):
            raise TimeoutError(
                f"Files in {self._pattern} are still being written. Try later."
            )
        self._table.append(files.coalesce(1), label)
        yield
        raise_if_changed(
            files.join(self._table.written_as(label), FILE_STATE_COLUMNS, "left_anti")
        )
        self._table.fold_if_fragmented()

    def require_unchanged(self) -> None:
        """Verify that every previously read file is either unchanged or deleted."""
        if self._table.exists():
            self.require_read(
                self.present_files().join(self._table.read(), "path", "left_semi")
            )

    def require_read(self, files: DataFrame) -> None:
        """Verify that all the given files have been read in their current state.

        This also detects files that the stream skipped because they were still empty.
        """
        entries = (
            self._table.read()
            if self._table.exists()
            else empty_frame(self._spark, files.schema)
        )
        raise_if_changed(files.join(entries, FILE_STATE_COLUMNS, "left_anti"))


def raise_if_changed(changed_files: DataFrame) -> None:
    """Raise ``SourceChangedError`` for the first ``path`` in ``changed_files``, if any."""
    if first_file := changed_files.orderBy("path").first():
        raise SourceChangedError(first_file.path)
