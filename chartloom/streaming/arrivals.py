"""Checkpointed micro-batch streams over a data directory.

A job supplies a handler that receives each micro-batch and its batch ID. Handlers must be
idempotent: after a failure, the last batch is replayed with the same ID and rows. Scratch tables
created by a handler last only for that call.

A stream stops once it has processed all available data. If ``spark.chartloom.triggerInterval`` is
set, a stream that watches a directory or a loaded table runs until it is stopped.

Files must be immutable once they land in a watched directory or, with
``spark.chartloom.settleSeconds``, once they have been stable for that long. Each batch's files are
validated against a ledger. The whole directory is audited at startup, after catching up, and every
``AUDIT_SECONDS`` in between. With ``spark.chartloom.followAppends``, CSV files may grow, and
appended lines are processed like new files.
"""

import math
import time
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from chartloom import filesystem
from chartloom.operators.frames import empty_frame
from chartloom.schemas import Table
from chartloom.session import is_enabled
from chartloom.sources.buckets import find_bucket_path
from chartloom.sources.commits import Commit
from chartloom.sources.export import CsvExport
from chartloom.sources.folder import (
    export_path,
    files_version,
    in_session_dialect,
    is_archive,
    is_curated,
    parquet_path,
    read_table,
)
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.records import read_validated_records
from chartloom.sources.store import JobOutputs, StoredTable
from chartloom.streaming.growth import FOLLOW_APPENDS, FileTailer
from chartloom.streaming.ledger import FileLedger, SourceChangedError
from chartloom.workspace import scratch_scope

RowsHandler = Callable[[DataFrame, int], None]
FilesHandler = Callable[[list[str], int], None]
ExportHandler = Callable[[CsvExport, int], None]

TRIGGER_INTERVAL = "spark.chartloom.triggerInterval"

# The file backlog at startup is processed in this many micro-batches, or more if needed to stay
# within the per-batch file limit.
NUM_BATCHES = 3
MAX_FILES_PER_DELIVERY = 10_000
AUDIT_SECONDS = 60

_MAX_ROWS_PER_FILE = 500_000


def batch_label(number: int) -> str:
    """Return the label under which a micro-batch is written to a stored table."""
    return f"delivery{number}"


def empty_batch(spark: SparkSession, table: Table, columns: Sequence[str]) -> DataFrame:
    """Return an empty micro-batch for initializing results before any data has arrived."""
    return empty_frame(spark, StructType([table.schema[name] for name in columns]))


def wrap_export_handler(
    spark: SparkSession, apply: ExportHandler, **options
) -> FilesHandler:
    """Wrap ``apply`` to receive each batch's files as a ``CsvExport`` opened with ``options``.

    Each file's columns are mapped by its own header, and large files are split across tasks.
    """

    def open_and_apply(paths: list[str], number: int) -> None:
        patterns = list(map(filesystem.literal_pattern, paths))
        apply(
            in_session_dialect(CsvExport.from_files(spark, patterns, **options)), number
        )

    return open_and_apply


class MicroBatchStream:
    """Micro-batch stream for the job ``name``, checkpointed in the job's output directory."""

    def __init__(self, outputs: JobOutputs, name: str):
        self._spark = outputs.spark
        self._outputs = outputs
        self._name = name
        self._copy = outputs.table(f"{name}_deliveries")
        self._checkpoint = f"{outputs.path}/_checkpoints/{name}"

    def for_new_rows(
        self, data_dir: str, table: Table, columns: Sequence[str], apply: RowsHandler
    ) -> None:
        """Call ``apply`` on the new typed rows of a table in a data directory.

        Parquet or CSV directories and loaded tables are watched in place. Any other source is
        processed once. ``SourceChangedError`` is raised if that source differs on a later run, if
        a file in a watched directory changes after it was read, or if a loaded table is replaced.
        """
        spark = self._spark
        loaded = LoadedTable(JobOutputs(self._spark, data_dir), table)

        def process_loaded(files: list[str], number: int) -> None:
            apply(loaded.accepted_in(files).select(*columns), number)

        def process_parquet(files: list[str], number: int) -> None:
            reader = spark.read.schema(table.schema).options(
                basePath=parquet_path(data_dir, table)
            )
            apply(
                reader.parquet(*map(filesystem.literal_pattern, files)).select(
                    *columns
                ),
                number,
            )

        def process_csv(export: CsvExport, number: int) -> None:
            apply(read_validated_records(export, table).select(*columns), number)

        is_typed = is_curated(spark, data_dir, table)
        if not is_typed and loaded.stored.exists():
            return self.for_new_writes(loaded.stored, process_loaded)
        path = (
            parquet_path(data_dir, table)
            if is_typed
            else export_path(spark, data_dir, table)
        )
        if not (is_typed or is_archive(path)):
            return self.for_new_csv(path, process_csv, numbered=False)

        bucket_path = find_bucket_path(spark, data_dir, table)
        if is_typed and not bucket_path and filesystem.is_directory(spark, path):
            self._require_same(path, "parquet-folder")
            return self._watch(path, process_parquet)
        self._require_same(
            bucket_path or path, files_version(spark, bucket_path or path)
        )
        staging_path = self._split_into_files(data_dir, table, columns)
        source = {"format": "parquet", "path": staging_path, "schema": table.schema}
        return self._run(source, columns, apply)

    def for_new_csv(self, path: str, apply: ExportHandler, numbered: bool) -> None:
        """Call ``apply`` on new CSV files in a directory, or once on a single file.

        With ``FOLLOW_APPENDS``, appended lines are also processed in both cases.
        """
        if is_enabled(self._spark, FOLLOW_APPENDS):
            self._require_same(path, "growing-csv")
            return self._follow(path, apply)
        files_handler = wrap_export_handler(self._spark, apply, numbered=numbered)
        if filesystem.is_directory(self._spark, path):
            self._require_same(path, "csv-folder")
            return self._watch(path, files_handler)
        self._require_same(path, files_version(self._spark, path))
        # The file source requires a directory or glob, so express the single file as a glob.
        return self._for_new_files(f"{path[:-1]}[{path[-1]}]", files_handler)

    def for_new_writes(
        self, source: StoredTable, apply: FilesHandler, is_copy: bool = False
    ) -> None:
        """Call ``apply`` on a stored table's new files, skipping superseded or aborted commits.

        Args:
            is_copy: Whether the job populates the table itself, so there is no need to poll it.
        """
        base_version = source.current_commits()[0].number
        self._require_same(source.path, f"write-{base_version}")

        def apply_to_committed(paths: list[str], number: int) -> None:
            committed_files = []
            for commit, files in groupby(paths, Commit.at):
                if commit.number >= base_version and source.commits.will_finish(commit):
                    if commit.number > max(base_version, commit.since):
                        raise SourceChangedError(source.path)
                    committed_files.extend(files)
            if committed_files:
                apply(committed_files, number)

        pattern = filesystem.literal_pattern(source.path)
        self._for_new_files(pattern, apply_to_committed, grows=not is_copy)

    def _watch(self, directory: str, apply: FilesHandler) -> None:
        """Process new files in a directory and validate all processed files against a ledger."""
        ledger, audited_at = (
            FileLedger(self._outputs, self._name, directory),
            time.monotonic(),
        )
        ledger.require_unchanged()
        initial_files = ledger.present_files()

        def apply_with_ledger(paths: list[str], number: int) -> None:
            nonlocal audited_at
            if time.monotonic() > audited_at + AUDIT_SECONDS:
                ledger.require_unchanged()
                audited_at = time.monotonic()
            with ledger.reading(paths, batch_label(number)):
                apply(paths, number)

        def audit_when_idle(query: StreamingQuery) -> None:
            while not query.awaitTermination(AUDIT_SECONDS):
                current_files = ledger.present_files()
                query.processAllAvailable()
                if query.isActive:
                    ledger.require_read(current_files)

        if self._spark.conf.get(TRIGGER_INTERVAL, None):
            self._for_new_files(
                directory, apply_with_ledger, grows=True, wait=audit_when_idle
            )
        else:
            self._for_new_files(directory, apply_with_ledger)
            ledger.require_read(initial_files)

    def _follow(self, path: str, apply: ExportHandler) -> None:
        """Tail CSV files and process their new lines.

        Spark's file source never rereads a file, so a rate source provides batch IDs, triggers and
        replay. Without a trigger interval, it emits one new tick per query run.
        """
        tailer = FileTailer(self._outputs, self._name, path, MAX_FILES_PER_DELIVERY)
        interval = self._spark.conf.get(TRIGGER_INTERVAL, None)

        def apply_to_appended(_tick: DataFrame, number: int) -> None:
            if export := tailer.delivery(batch_label(number)):
                apply(export, number)

        ticks = self._spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        self._deliver(ticks, apply_to_appended, interval)
        while tailer.is_behind and not interval:
            self._deliver(ticks, apply_to_appended, interval)

    def _require_same(self, source: str, version: str) -> None:
        """Record the source version on the first run, and raise if it differs on a later run."""
        marker_dir = f"{self._checkpoint}_source"
        markers = filesystem.find(self._spark, marker_dir, "*")
        if not markers:
            filesystem.create_directory(self._spark, f"{marker_dir}/{version}")
        elif not markers[0].endswith(f"/{version}"):
            raise SourceChangedError(source)

    def _split_into_files(
        self, data_dir: str, table: Table, columns: Sequence[str]
    ) -> str:
        if not self._copy.exists():
            df = read_table(self._spark, data_dir, table).select(*columns)
            rows_per_file = min(
                max(math.ceil(df.count() / NUM_BATCHES), 1), _MAX_ROWS_PER_FILE
            )
            self._copy.replace(df, maxRecordsPerFile=rows_per_file)
        return self._copy.current_commits()[0].path

    def _for_new_files(self, pattern: str, apply: FilesHandler, **options) -> None:
        def apply_to_paths(batch_df: DataFrame, number: int) -> None:
            if paths := sorted(row.path for row in batch_df.collect()):
                apply(paths, number)

        listing = {"format": "binaryFile", "path": pattern, "recursiveFileLookup": True}
        self._run(listing, ["path"], apply_to_paths, **options)

    def _run(
        self,
        source: dict,
        columns: Sequence[str],
        apply: RowsHandler,
        grows: bool = False,
        wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
    ) -> None:
        interval = self._spark.conf.get(TRIGGER_INTERVAL, None) if grows else None
        backlog = self._spark.read.load(**source)
        # The current backlog does not predict the file arrival rate of a long-running stream.
        batch_size = (
            math.inf if interval else math.ceil(len(backlog.inputFiles()) / NUM_BATCHES)
        )
        stream = self._spark.readStream.load(
            **{"schema": backlog.schema} | source,
            maxFilesPerTrigger=min(max(batch_size, 1), MAX_FILES_PER_DELIVERY),
            # By default, a file that is moved in with a timestamp over a week old is never read.
            maxFileAge="36500d",
        )
        self._deliver(stream.select(*columns), apply, interval, wait)

    def _deliver(
        self,
        stream: DataFrame,
        apply: RowsHandler,
        interval: str | None,
        wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
    ) -> None:
        source_errors = []

        def process_batch(batch_df: DataFrame, number: int) -> None:
            try:
                with scratch_scope(self._spark, "delivery"):
                    apply(batch_df, number)
            except SourceChangedError as error:
                # Spark propagates only the error message, but callers catch this error by type.
                source_errors.append(error)
                raise

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(checkpointLocation=self._checkpoint)
        try:
            wait(query)
        except StreamingQueryException:
            if source_errors:
                raise source_errors[0] from None
            raise
        finally:
            query.stop()
