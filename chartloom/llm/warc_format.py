"""WARC 1.1 records in Zstandard frames, per the IIPC's "Zstandard Compression for WARC Files".

An archive starts with a skippable frame containing its dictionary. Each record follows in its own
frame, which allows random access given only the record's offset and the dictionary.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import zstandard

# Skippable frames have sixteen magic numbers, one of which is reserved for dictionaries.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
# A skippable frame's header is its magic number followed by its content size.
_FRAME_HEADER_FORMAT = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE_MAGIC_RANGE[0], 0)

_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 * 1024
# Dictionary training fails with too few samples and does not benefit from very long ones.
_MIN_SAMPLES = 16
_MAX_SAMPLE_BYTES = 128 * 1024
_MIN_DICTIONARY_BYTES = 1024
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 16


class CompressionSettings(NamedTuple):
    """Settings for archive compression and file rollover.

    Attributes:
        level: Zstandard compression level.
        dictionary_bytes: Maximum dictionary size.
        sample_bytes: Size of the dictionary training sample, taken from each task's first records.
        archive_bytes: Compressed size at which to roll over to a new archive.
    """

    level: int = 6
    dictionary_bytes: int = 110 * 1024
    sample_bytes: int = 4 * 1024**2
    archive_bytes: int = 32 * 1024**2


class StoredRecord(NamedTuple):
    """A parsed record, with the offset and size of its frame in the archive."""

    offset: int
    n_bytes: int
    fields: dict[str, str]
    block: bytes


def serialize_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers, with lowercased names, and the remaining bytes."""
    head, _, body = message.partition(_BLANK_LINE)
    headers = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record."""
    return (
        serialize_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def _train_dictionary(
    records: Sequence[bytes], settings: CompressionSettings
) -> zstandard.ZstdCompressionDict:
    samples = [
        record[start : start + _MAX_SAMPLE_BYTES]
        for record in records
        for start in range(
            0, min(len(record), settings.sample_bytes), _MAX_SAMPLE_BYTES
        )
    ]
    target_size = sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = max(min(target_size, settings.dictionary_bytes), _MIN_DICTIONARY_BYTES)
    samples *= -(-_MIN_SAMPLES // len(samples))
    # Fixing the segment size (k) and dmer size (d) skips the trainer's parameter search.
    return zstandard.train_dictionary(
        size, samples, k=512, d=8, steps=1, split_point=1.0, level=settings.level
    )


def _take_bytes(chunks: Iterator[bytes], n_bytes: int) -> list[bytes]:
    """Consume and return chunks until their total size reaches or exceeds ``n_bytes``."""
    batch = []
    for chunk in chunks:
        batch.append(chunk)
        n_bytes -= len(chunk)
        if n_bytes <= 0:
            break
    return batch


def build_archives(
    records: Iterable[bytes], settings: CompressionSettings
) -> Iterator[bytes]:
    """Yield archives, compressing each record with a dictionary trained on the first records."""
    records = iter(records)
    sample = _take_bytes(records, settings.sample_bytes)
    if not sample:
        return
    dictionary = _train_dictionary(sample, settings)
    dict_data = zstandard.ZstdCompressor(settings.level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        settings.level, dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(sample, records))
    while batch := _take_bytes(frames, settings.archive_bytes):
        yield b"".join(
            [
                struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dict_data)),
                dict_data,
                *batch,
            ]
        )


def _build_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.decompress(dict_data)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _read_frame(
    archive: memoryview, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        chunk = archive[offset : offset + _READ_CHUNK_BYTES]
        if not chunk:
            raise ValueError("The archive ends inside a record.")
        parts.append(frame.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(frame.unused_data)


def parse_archive(archive: memoryview) -> Iterator[StoredRecord]:
    """Yield the records of an archive, with or without a dictionary. Raise on corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, n_bytes = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, offset)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            end = offset + struct.calcsize(_FRAME_HEADER_FORMAT) + n_bytes
            if magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(bytes(archive[end - n_bytes : end]))
        else:
            record, end = _read_frame(archive, offset, decompressor)
            headers, body = parse_message(record)
            if len(body) != int(headers["content-length"]) + len(_BLANK_LINE):
                raise ValueError(f"The frame at byte {offset} is not one whole record.")
            yield StoredRecord(
                offset, end - offset, headers, body.removesuffix(_BLANK_LINE)
            )
        offset = end
