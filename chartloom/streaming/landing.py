"""Incrementally ingest observation files from a landing directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.operators.lookup import lookup
from chartloom.operators.narrowing import pushdown_predicate
from chartloom.schemas import OBSERVATIONS
from chartloom.sources.export import CsvExport
from chartloom.sources.folder import export_path, is_archive, open_export
from chartloom.sources.loaded import ACCEPTED, QUARANTINED, LoadedTable
from chartloom.sources.store import JobOutputs, StoredTable
from chartloom.sources.writers import archived_file_id, partition_csv_lines
from chartloom.streaming.arrivals import (
    MicroBatchStream,
    wrap_export_handler,
    batch_label,
)
from chartloom.streaming.ledger import SourceChangedError


def _unpack_new_files(export: CsvExport, outputs: JobOutputs) -> StoredTable:
    """Unpack each new file in the archive to text exactly once.

    File IDs are first committed to a manifest, then unpacked under that commit's number. A run
    interrupted between the two steps is completed before more files are added to the manifest.
    """
    manifest = outputs.table("unpacked_file_ids")
    landing = outputs.table(
        "landed_files", file_format="text", partition_by=["file_id", "part"]
    )

    def unpack_latest_commit() -> None:
        latest_commit = next(manifest.commits.finished())
        if not landing.has(label := f"list{latest_commit.number}"):
            ids = manifest.read_commit(latest_commit).select("file_id")
            lines = lookup(
                export.lines.filter(pushdown_predicate(ids)),
                ids,
                ["file_id"],
                "left_semi",
            )
            landing.append(partition_csv_lines(replace(export, lines=lines)), label)

    files = export.lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    if manifest.exists():
        unpack_latest_commit()
        unmatched_files = files.join(manifest.read(), files.columns, "left_anti")
        if changed := unmatched_files.join(
            manifest.read(), "file_id", "left_semi"
        ).first():
            raise SourceChangedError(f"File {changed.file_id} of the archive")
        manifest.append_any(unmatched_files)
    else:
        manifest.append(files)
    unpack_latest_commit()
    return landing


def stream_ingest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming observation file exactly once and return per-file statistics.

    The job watches the export's CSV directory and identifies files by path. For an archived
    export, each run first unpacks any new files, which keep their numeric IDs.
    """
    outputs = JobOutputs(spark, output_dir)
    stream = MicroBatchStream(outputs, "live_ingestion")
    target = LoadedTable(outputs, OBSERVATIONS)

    def load_batch(export: CsvExport, batch_id: int) -> None:
        target.append(export, batch_label(batch_id))

    path = export_path(spark, data_dir, OBSERVATIONS)
    file_id = F.col("file_id")
    if is_archive(path):
        landing = _unpack_new_files(open_export(spark, data_dir, OBSERVATIONS), outputs)
        # Archived lines may contain carriage returns, which must not be read as line separators.
        stream.for_new_writes(
            landing, wrap_export_handler(spark, load_batch, line_end="\n"), is_copy=True
        )
        file_id = archived_file_id(file_id)
    else:
        stream.for_new_csv(path, load_batch, numbered=True)

    is_accepted = F.col("outcome") == ACCEPTED
    accepted_observed_at = F.when(is_accepted, F.col("observed_at"))
    records = target.records()
    return records.groupBy(file_id.alias("file_id")).agg(
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(F.col("outcome") == QUARANTINED).alias("n_rejected"),
        F.count_if(is_accepted & F.col("value_text").isNull()).alias("n_no_value"),
        F.min(accepted_observed_at).alias("first_at"),
        F.max(accepted_observed_at).alias("last_at"),
    )
