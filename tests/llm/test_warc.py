"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from chartloom.llm import warc
from chartloom.llm.jobs import archived_pages, read_pages
from chartloom.llm.warc import (
    name_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from chartloom.llm.warc_format import (
    CompressionSettings,
    build_archives,
    parse_archive,
    serialize_record,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_unique_text,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, base_dir, rows, **options):
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows).repartition(3), "payload", "identity"
    )
    write_archives(pages, str(base_dir / "out"), **options)
    return read_archives(spark, str(base_dir / "out"))


def test_duplicate_payloads_use_smallest_id_as_response_record(spark, tmp_path):
    rows = [
        (7, "a", "é"),
        (3, "b", "é"),
        (None, "c", "é"),
        (5, "d", None),
        (9, "e", ""),
    ]
    records = round_trip(spark, tmp_path, [*rows, rows[1], (4, "f", "x")])
    assert_rows(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            *[(3, 2, digest("é".encode()), "response", None)] * 2,
            (7, 2, digest("é".encode()), "revisit", 3),
            (None, 2, digest("é".encode()), "revisit", 3),
            (5, 0, digest(b""), "response", None),
            (9, 0, digest(b""), "revisit", 5),
            (4, 1, digest(b"x"), "response", None),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    records = round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
    assert_rows(
        records.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, None), (4, 3)],
    )


def test_round_trip_preserves_edge_case_large_and_skewed_payloads(
    spark, tmp_path, nothing_is_small
):
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, framing, make_unique_text(0, 1000) * 700, *["hot"] * 300]
    records = round_trip(
        spark, tmp_path, [(n, f"a://{n}", text) for n, text in enumerate(texts)]
    )
    expected = [(n, (text or "").encode()) for n, text in enumerate(texts)]
    assert_rows(resolve_revisits(records).select("page_id", "payload"), expected)


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    rows = [(1, "a://x/\r\nPage-ID: 2", "p"), (2, None, "q"), (3, "a://é/\u2028", "r")]
    assert_rows(
        round_trip(spark, tmp_path, rows).select("page_id", "url"),
        [(1, "a://x/%0D%0APage-ID:%202"), (2, "about:blank"), (3, "a://é/\u2028")],
    )


def test_records_decompress_independently_with_embedded_dictionary(
    spark, medium_tables, tmp_path
):
    output_dir = tmp_path / "out"
    compression = CompressionSettings(archive_bytes=60_000)
    write_archives(
        read_pages(spark, medium_tables), str(output_dir), compression=compression
    )
    records = read_archives(spark, str(output_dir)).collect()
    (output_dir,) = output_dir.glob("**/archives")
    assert (
        len({row.archive for row in records})
        == len(list(output_dir.glob("*.warc.zst")))
        > 2
    )

    n_bytes_without_dict = 0
    for row in records:
        content = (output_dir / row.archive).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[row.archive_offset :][: row.stored_bytes]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        raw_record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert raw_record.startswith(b"WARC/1.1\r\n") and raw_record.endswith(
            row.payload + b"\r\n\r\n"
        )
        n_bytes_without_dict += len(zstandard.compress(raw_record, compression.level))
    assert sum(row.stored_bytes for row in records) < 0.8 * n_bytes_without_dict

    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        io.BytesIO(content), 4096, True
    )
    assert stream.read().count(b"WARC/1.1\r\n") == sum(
        r.archive == row.archive for r in records
    )


def test_truncated_or_corrupt_archive_raises():
    (archive,) = build_archives(
        [serialize_record({}, make_unique_text(0, 200).encode())], CompressionSettings()
    )
    assert [record.block for record in parse_archive(memoryview(archive))] == [
        make_unique_text(0, 200).encode()
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(parse_archive(memoryview(archive[:-9])))
    with pytest.raises(zstandard.ZstdError):
        list(parse_archive(memoryview(archive[:-1] + bytes([archive[-1] ^ 1]))))


def test_archived_pages_match_brute_force(spark, small_tables, tmp_path):
    rng = random.Random(0)
    pages = [row.html for row in read_pages(spark, small_tables).collect()] + [
        None,
        "",
    ] * 5
    rows = [(n, "a://", rng.choice(pages)) for n in rng.sample(range(-999, 999), 300)]
    expected = []
    for page_id, _, html in rows:
        min_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        type_and_ref = ("response", None) if min_id == page_id else ("revisit", min_id)
        payload = (html or "").encode()
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    data_dir = stored(
        make_df(spark, PAGE_SCHEMA, rows).repartition(3), tmp_path, "pages"
    )
    assert_rows(archived_pages(spark, data_dir, data_dir), expected)


def test_interrupted_write_exposes_no_partial_data_and_rerun_recovers(spark, tmp_path):
    rows = [(n, "a://", make_unique_text(n, 30)) for n in range(90)]
    path = str(tmp_path / "out")

    def write_with_failure_at(step: str) -> None:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(warc, step, lambda *_: 1 / 0)
            round_trip(spark, tmp_path, rows)

    write_with_failure_at("constant_rows")
    with pytest.raises(FileNotFoundError, match="No run has finished"):
        read_archives(spark, path)

    write_with_failure_at("name_archives")
    first_file, *other_files = Path(path).glob("**/*2-full/archives/*.txt")
    first_file.rename(first_file.with_suffix(".warc.zst"))
    assert read_archives(spark, path).count() == 90
    name_archives(spark, path)
    assert len(list(first_file.parent.glob("*.warc.zst"))) == 1 + len(other_files) == 3
    assert read_archives(spark, path).count() == 90

    first_file.with_suffix(".warc.zst").unlink()
    with pytest.raises(warc.IncompleteArchivesError):
        read_archives(spark, path)
    assert round_trip(spark, tmp_path, rows).count() == 90
    assert len(list(first_file.parent.glob("*.warc.zst"))) == 2
