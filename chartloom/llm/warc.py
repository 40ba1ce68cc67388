"""Read and write crawled pages as dictionary-compressed web archives (``.warc.zst``).

Tasks build complete archives of bounded size and Spark's file writer commits them, so any storage
that Spark supports works, and failed or retried tasks leave no orphaned files. Each write creates
a new version with a manifest, so readers get either all of its pages or an error.
"""

import base64
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartloom import filesystem
from chartloom.functions.columns import column, total
from chartloom.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from chartloom.llm.rows import encode_utf8
from chartloom.llm.warc_format import (
    EMPTY_FRAME,
    CompressionSettings,
    StoredRecord,
    build_archives,
    serialize_message,
    parse_archive,
    serialize_record,
    parse_message,
)
from chartloom.operators.frames import constant_rows
from chartloom.operators.lookup import lookup, salted_lookup
from chartloom.sources.editions import latest_version_path, new_edition
from chartloom.sources.measured import compute_metrics, write_with_metrics
from chartloom.workspace import materialize, materialized_briefly

logger = logging.getLogger(__name__)

SUFFIX = ".warc.zst"
# File extension used by Spark's text writer.
_WRITTEN_SUFFIX = ".txt"
_MANIFEST_SCHEMA = "n_archives long, n_bytes long, n_records long"
PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "archive_offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)


class IncompleteArchivesError(RuntimeError):
    """Raised when the archives in a directory do not match its manifest."""


def _sha1_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(url: str | None) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(
        lambda found: quote(found[0]), url or PLACEHOLDER_URL
    )


def _record_id(capture: dict, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit in any task can derive the ID of its response."""
    name = f"{capture['page_id']} {capture['url']!r} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    capture = page["capture"]
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original != capture
    digest = _sha1_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return serialize_record(warc_headers, block)


def _write_archive_files(
    captures: DataFrame, path: str, date: str, compression: CompressionSettings
) -> dict[str, int]:
    """Write the archives and return the file and byte counts collected during the write."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for content in build_archives(records, compression):
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    def write(archives: DataFrame) -> None:
        # The text writer copies bytes unchanged but requires a line separator. Use an empty
        # skippable frame, which every Zstandard reader ignores.
        writer = archives.select(F.col("content").cast("string")).write.options(
            maxRecordsPerFile=1
        )
        writer.text(path, compression="none", lineSep=EMPTY_FRAME.decode())

    metrics = {
        "n_archives": F.count("*"),
        "n_bytes": total(F.length("content") + len(EMPTY_FRAME)),
    }
    return write_with_metrics(
        write, captures.mapInArrow(pack_batches, "content binary"), metrics
    )[1]


def _read_archive_files(spark: SparkSession, edition: str, **options) -> DataFrame:
    archive_dir = filesystem.literal_pattern(f"{edition}/archives")
    return spark.read.load(
        archive_dir, format="binaryFile", ignoreCorruptFiles=False, **options
    )


def _rename_archive_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            fs, path = FileSystem.from_uri(uri)
            # Another task attempt may have already renamed the file.
            with suppress(FileNotFoundError):
                fs.move(path, path.removesuffix(_WRITTEN_SUFFIX) + SUFFIX)
        yield batch


def name_archives(spark: SparkSession, path: str) -> None:
    """Rename the archives in parallel to use the ``.warc.zst`` suffix that other tools expect.

    This is safe to interrupt and rerun, and ``read_archives`` accepts either suffix. On storage
    that Arrow cannot open, the files keep the names that Spark gave them.
    """
    version_path = latest_version_path(spark, path)
    try:
        FileSystem.from_uri(quote(version_path, safe="/:@"))
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "The archives in %s keep the suffix %s: %s", path, _WRITTEN_SUFFIX, error
        )
        return
    read_options = {"pathGlobFilter": f"*{_WRITTEN_SUFFIX}", "ignoreMissingFiles": True}
    uris = _read_archive_files(spark, version_path, **read_options).select(
        "_metadata.file_path"
    )
    uris.mapInArrow(_rename_archive_files, uris.schema).count()


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionSettings = CompressionSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one WARC record per page to a new version under ``path``.

    Identical payloads are deduplicated: the page with the smallest ID, then URL, is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Null IDs sort last, and
    duplicates with the same ID and URL as the response are also written as responses.

    Null payloads are written as empty, null or empty URLs become ``PLACEHOLDER_URL``, and spaces
    and control characters in URLs are percent-encoded. Large pages are not split across records.
    Other columns are ignored, and empty input produces a version with no records. An interrupted
    run is safe to retry, and earlier versions are not modified.

    Args:
        min_revisit_bytes: Smaller payloads are always stored, since a reference saves no space.
        captured_at: Timestamp of the records. Defaults to the current time.
        payload_column: A string or binary column. Strings are stored as UTF-8.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = column(id_column).cast("long")
    capture = F.struct(
        page_id.isNull().alias("has_no_id"),
        page_id.alias("page_id"),
        column(url_column).alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"), encode_utf8(payload_column).alias("payload")
    )
    # Deduplicate on SHA-256. Records carry SHA-1 by convention, but its collisions can be crafted.
    captures = captures.withColumn("identity", F.unhex(F.sha2("payload", 256)))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.min("capture").alias("original"), F.count("*").alias("n_captures"))
        .where(F.col("n_captures") > 1)
        .drop("n_captures")
    )
    spark = pages.sparkSession
    with materialized_briefly(originals, "originals") as materialized, new_edition(
        spark, path
    ) as version_path:
        write = partial(
            _write_archive_files,
            path=f"{version_path}/archives",
            date=date,
            compression=compression,
        )
        joined = lookup(captures, materialized, ["identity"]).drop("identity")
        file_metrics, record_metrics = write_with_metrics(
            write, joined, {"n_records": F.count("*")}
        )
        constant_rows(spark, [file_metrics | record_metrics]).write.json(
            f"{version_path}/manifest"
        )
    name_archives(spark, path)


def _record_to_row(record: StoredRecord, archive: str) -> dict:
    warc_headers = record.fields
    http_headers, payload = parse_message(record.block)
    declared_digest = warc_headers.get("warc-payload-digest", "").removeprefix("sha1:")
    is_response = warc_headers["warc-type"] == "response"
    digest = _sha1_digest(payload) if is_response else declared_digest
    if declared_digest not in ("", digest):
        raise ValueError(
            f"The payload at byte {record.offset} of {archive} has another digest."
        )

    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    return {
        "page_id": parse_int(warc_headers.get("page-id")),
        "url": warc_headers["warc-target-uri"],
        "record_type": warc_headers["warc-type"],
        "record_id": warc_headers["warc-record-id"],
        "refers_to": parse_int(warc_headers.get("refers-to-page-id")),
        "refers_to_record": warc_headers.get("warc-refers-to"),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "archive": archive,
        "archive_offset": record.offset,
        "stored_bytes": record.n_bytes,
    }


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            for record in parse_archive(memoryview(content.as_buffer())):
                if record.fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_to_row(record, name))
                    n_bytes += len(record.block)
                if n_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _validate_against_manifest(spark: SparkSession, edition: str, **found: int) -> None:
    manifest = spark.read.json(
        filesystem.literal_pattern(f"{edition}/manifest"), _MANIFEST_SCHEMA
    ).first()
    if not found.items() <= manifest.asDict().items():
        raise IncompleteArchivesError(
            f"{edition} has {found}, but its manifest says {manifest}."
        )


def unpack_archives(files: DataFrame) -> DataFrame:
    """Extract response and revisit records from archives loaded with the ``binaryFile`` source.

    A corrupt archive fails the read.

    Returns:
        ``page_id``, ``url``, ``record_type`` and ``record_id``; for revisits, ``refers_to`` and
        ``refers_to_record``, the page ID and record ID of the response; ``payload``, null for
        revisits; ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) of the full payload;
        and ``archive``, ``archive_offset`` and ``stored_bytes``, which locate the record's frame.
    """
    archives = files.select(F.substring_index("path", "/", -1).alias("name"), "content")
    return archives.mapInArrow(_unpack_batches, from_arrow_schema(_RECORD_SCHEMA))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by ``write_archives``.

    The file count and total size are validated against the manifest. See ``unpack_archives`` for
    the output schema.
    """
    version_path = latest_version_path(spark, path)
    files = _read_archive_files(spark, version_path, ignoreMissingFiles=False)
    file_metrics = compute_metrics(
        files, {"n_archives": F.count("*"), "n_bytes": total("length")}
    )
    _validate_against_manifest(spark, version_path, **file_metrics)
    return unpack_archives(files)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Materialize ``read_archives`` without payloads and validate the record count."""
    version_path = latest_version_path(spark, path)
    index = materialize(
        read_archives(spark, version_path).drop("payload"), "archive-index"
    )
    _validate_against_manifest(spark, version_path, n_records=index.count())
    return index


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from its response, or null if the response is missing."""
    is_revisit = F.col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    payloads = responses.select("record_id", "payload").dropDuplicates(["record_id"])
    revisits = records.where(is_revisit).drop("payload")
    resolved = salted_lookup(revisits, payloads, {"refers_to_record": "record_id"})
    return responses.unionByName(resolved)
