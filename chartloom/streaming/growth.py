"""Tail append-only CSV files.

A progress table stores the count and digest of the lines consumed from each file. A file whose
length or modification time has changed is reread, split across tasks as usual. If the consumed
prefix is unchanged, the complete lines after it form the next micro-batch.
"""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom import filesystem
from chartloom.functions.columns import any_of, zero_if_null
from chartloom.functions.fields import has_odd_quotes
from chartloom.operators.frames import empty_frame
from chartloom.operators.lookup import lookup
from chartloom.session import is_enabled
from chartloom.sources.export import MULTILINE_CSV, CsvExport
from chartloom.sources.folder import in_session_dialect
from chartloom.sources.store import JobOutputs
from chartloom.sources.text_files import COMPRESSED_SUFFIXES, TextFiles
from chartloom.streaming.ledger import (
    FILE_STATE_COLUMNS,
    list_file_states,
    raise_if_changed,
)
from chartloom.workspace import materialize

# Session setting that lets streams process lines appended to CSV files.
FOLLOW_APPENDS = "spark.chartloom.followAppends"

# A file's first n_lines have been consumed; those after n_before belong to its latest batch.
PROGRESS_SCHEMA = (
    "file_id string, path string, length long, modificationTime timestamp, header_text string, "
    "n_before long, n_lines long, n_bytes long, digest long, has_open_end boolean"
)

_LINE_COLUMNS = ["file_id", "line_no", "line_text"]
_CONSUMED_COLUMNS = ["n_lines", "n_bytes", "digest"]
# The text reader skips a byte order mark, so a file's lines can be this much shorter than the file.
_BOM_BYTES = 3


class FileTailer:
    """Incremental reader that tracks the consumed offset of each CSV file at a path.

    Only LF or CRLF terminates a line. An unterminated last line, or a record with an unclosed
    quoted field, is deferred with a warning until it is complete. A file may be deleted once it
    has been read, and a renamed file is treated as new. Any change to consumed lines raises
    ``SourceChangedError``.

    Attributes:
        is_behind: Whether the file limit left some changed files out of the latest batch.
    """

    def __init__(self, outputs: JobOutputs, name: str, pattern: str, max_files: int):
        self._spark = outputs.spark
        self._pattern = pattern
        self._max_files = max_files
        self._schema = StructType.fromDDL(PROGRESS_SCHEMA)
        self._table = outputs.table(
            f"{name}_progress", keys=["file_id"], schema=self._schema
        )
        self._is_multiline = is_enabled(self._spark, MULTILINE_CSV)
        self.is_behind = False

    def delivery(self, label: str) -> CsvExport | None:
        """Return records appended since the last batch, with exact line numbers, or None if empty.

        Offsets are committed under ``label`` before the records are returned, so a retry with the
        same label replays the same records even if the files have since grown.
        """
        new_lines = (
            self._entered_lines(label)
            if self._table.has(label)
            else self._enter_lines(label)
        )
        if (
            new_lines is None
            or (records := new_lines.filter(F.col("line_no") > 1)).isEmpty()
        ):
            return None
        appended_files = self._table.written_as(label).filter(
            F.col("n_lines") > F.col("n_before")
        )
        headers = appended_files.select("file_id", F.lit(1), "header_text")
        export = CsvExport.from_lines(records.union(headers))
        return in_session_dialect(
            export if self._is_multiline else export.without_final_returns()
        )

    def _entered_lines(self, label: str) -> DataFrame:
        in_batch = F.col("line_no").between(F.col("n_before") + 1, F.col("n_lines"))
        return self._read(self._table.written_as(label), in_batch)

    def _enter_lines(self, label: str) -> DataFrame | None:
        changed = materialize(self._changed_files(), "changed-files")
        n_changed = changed.count()
        self.is_behind = n_changed > self._max_files
        if not n_changed:
            return None
        if self.is_behind:
            changed = changed.orderBy("modificationTime", "path").limit(self._max_files)
        lines = self._read(changed, F.col("line_no") > F.col("n_lines"))
        partial_records = materialize(self._open_ends(lines, changed), "open-ends")
        new_lines = _before(lines, partial_records)
        self._table.upsert(
            _advance_progress(changed, new_lines, partial_records).select(
                *self._schema.names
            ),
            label,
        )
        if pending := partial_records.orderBy("file_id").first():
            message = f"Line {pending.open_no} of {pending.file_id} waits for its record to end."
            warnings.warn(message, stacklevel=2)
        return new_lines

    def _changed_files(self) -> DataFrame:
        """Return new or modified files with their previously recorded progress."""
        progress = (
            self._table.read()
            if self._table.exists()
            else empty_frame(self._spark, self._schema)
        )
        file_id = F.col("_metadata.file_path").alias("file_id")
        listing = list_file_states(self._spark, self._pattern).select(
            file_id, *FILE_STATE_COLUMNS
        )
        consumed = progress.select("file_id", "header_text", *_CONSUMED_COLUMNS)
        changed = listing.join(progress, FILE_STATE_COLUMNS, "left_anti").join(
            consumed, "file_id", "left"
        )
        return changed.fillna(0, _CONSUMED_COLUMNS).withColumn(
            "n_before", F.col("n_lines")
        )

    def _read(self, files: DataFrame, predicate: Column) -> DataFrame:
        """Materialize matching lines and verify each file's first ``n_lines`` are unchanged."""
        patterns = [
            filesystem.literal_pattern(path)
            for (path,) in files.select("path").collect()
        ]
        numbered = TextFiles(self._spark, patterns, "\n").numbered_lines()
        lines = lookup(
            numbered, files.select("file_id", "n_before", "n_lines"), ["file_id"]
        )
        selected_lines = materialize(
            lines.filter(predicate).select(*_LINE_COLUMNS), "added-lines"
        )
        if not (resumed_files := files.filter(F.col("n_lines") > 0)).isEmpty():
            consumed_lines = lines.filter(F.col("line_no") <= F.col("n_lines"))
            digests = consumed_lines.groupBy("file_id").agg(_digest().alias("digest"))
            raise_if_changed(resumed_files.join(digests, digests.columns, "left_anti"))
        return selected_lines

    def _open_ends(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Return the starting line (``open_no``) of each file's trailing partial record, if any."""
        unterminated = _find_unterminated_lines(lines, files)
        if not self._is_multiline:
            return unterminated
        odd_quotes = (
            _before(lines, unterminated)
            .filter(has_odd_quotes("line_text"))
            .groupBy("file_id")
        )
        quote_stats = odd_quotes.agg(
            F.max("line_no").alias("open_no"), F.count("*").alias("n_odd")
        )
        candidates = unterminated.union(
            quote_stats.filter(F.col("n_odd") % 2 == 1).drop("n_odd")
        )
        return candidates.groupBy("file_id").agg(F.min("open_no").alias("open_no"))


def _digest() -> Column:
    return F.bit_xor(F.xxhash64("line_no", "line_text"))


def _bytes_with_line_feeds() -> Column:
    return F.sum(F.octet_length("line_text") + 1)


def _find_unterminated_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find unterminated last lines by comparing file length with total line bytes, including LFs.

    If a file grew during the read, its last line may have been split in two, so the last two lines
    are deferred. Compressed files count as complete because truncated ones fail to decompress.
    """
    line_stats = lines.groupBy("file_id").agg(
        F.max("line_no").alias("last_no"), _bytes_with_line_feeds().alias("new_bytes")
    )
    size_diff = F.col("length") - F.col("n_bytes") - F.col("new_bytes")
    is_complete = size_diff.isin(0, _BOM_BYTES) | any_of(
        map(F.col("path").endswith, COMPRESSED_SUFFIXES)
    )
    only_lf_missing = (size_diff + 1).isin(0, _BOM_BYTES)
    open_no = (F.col("last_no") - F.when(only_lf_missing, 0).otherwise(1)).alias(
        "open_no"
    )
    return (
        line_stats.join(files, "file_id")
        .filter(~is_complete)
        .select("file_id", open_no)
    )


def _before(lines: DataFrame, partial_records: DataFrame) -> DataFrame:
    is_complete = F.coalesce(F.col("line_no") < F.col("open_no"), F.lit(True))
    return (
        lookup(lines, partial_records, ["file_id"])
        .filter(is_complete)
        .select(*_LINE_COLUMNS)
    )


def _advance_progress(
    files: DataFrame, new_lines: DataFrame, partial_records: DataFrame
) -> DataFrame:
    """Return each file's progress (see ``PROGRESS_SCHEMA``) after consuming ``new_lines``."""
    increments = new_lines.groupBy("file_id").agg(
        F.count("*").alias("new_lines"),
        _bytes_with_line_feeds().alias("new_bytes"),
        _digest().alias("new_digest"),
    )
    first_lines = new_lines.filter(F.col("line_no") == 1)
    for updates in (increments, first_lines, partial_records):
        files = files.join(updates, "file_id", "left")
    return files.withColumns(
        {
            "header_text": F.coalesce("header_text", "line_text"),
            "n_lines": F.col("n_lines") + zero_if_null("new_lines"),
            "n_bytes": F.col("n_bytes") + zero_if_null("new_bytes"),
            "digest": F.col("digest").bitwiseXOR(zero_if_null("new_digest")),
            "has_open_end": F.col("open_no").isNotNull(),
        }
    )
