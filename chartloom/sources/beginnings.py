"""Read a prefix of an export, in file and line order, without a full scan.

The number of lines a job needs is not known in advance: lines may be empty or may not match a
search. The job therefore iterates over increasingly long prefixes until one is sufficient. Prefixes
grow geometrically, so the discarded reads cost a fraction of the final one.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate, count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.sources.export import LINE_SCHEMA, CsvExport
from chartloom.sources.text_files import (
    COMPRESSED_SUFFIXES,
    TYPICAL_COMPRESSION_RATIO,
    read_first_lines,
)
from chartloom.workspace import IterationCheckpoint

LINES_PER_BLOCK = 65_536

_GROWTH_FACTOR = 8
_TYPICAL_LINE_BYTES = 128
# Reads of up to this many lines are not worth splitting across tasks.
MAX_HEAD_LINES = 50_000
# For larger reads, estimate the byte size from a sample of leading lines and add headroom.
_SAMPLED_LINES = 5000
_BYTE_HEADROOM_FACTOR = 1.1
_MAX_LIMIT = 2**31 - 1


def _find_group_containing_row(
    df: DataFrame, group_cols: Sequence[str], n: int
) -> Row | None:
    """Find the group containing row ``n`` in sort order. ``n_before`` counts the rows before it."""
    # The single-partition window only processes one row per file or block of lines.
    running_total = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy(*group_cols)
    )
    group_counts = (
        df.groupBy(*group_cols)
        .count()
        .withColumn("n_before", running_total - F.col("count"))
    )
    return (
        group_counts.filter(F.col("n_before") + F.col("count") >= n)
        .orderBy(*group_cols)
        .first()
    )


def _with_block_start(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(
        "block_start", F.col(order_col) - F.pmod(order_col, F.lit(LINES_PER_BLOCK))
    )


def iter_archive_prefixes(
    spark: SparkSession, path: str, n_lines: int, whole_files: bool = False
) -> Iterator[CsvExport]:
    """Yield growing prefixes of a Parquet line archive, from about ``n_lines`` lines to all.

    Prefix bounds are pushed down to the scan, so only the ids of later files are read.
    """
    lines = spark.read.schema(LINE_SCHEMA).parquet(path)
    file_id = F.col("file_id")
    while last_file := _find_group_containing_row(lines, ["file_id"], n_lines):
        in_prefix = file_id <= last_file.file_id
        if not whole_files:
            blocks = _with_block_start(
                lines.filter(file_id == last_file.file_id), "line_no"
            )
            last_block = _find_group_containing_row(
                blocks, ["block_start"], n_lines - last_file.n_before
            )
            last_line = last_block.block_start + (LINES_PER_BLOCK - 1)
            in_prefix &= (file_id < last_file.file_id) | (F.col("line_no") <= last_line)
        yield CsvExport.from_lines(lines.filter(in_prefix))
        n_lines *= _GROWTH_FACTOR
    yield CsvExport.from_lines(lines)


def _estimate_text_bytes(spark: SparkSession, uri: str) -> int:
    """Estimate a file's uncompressed size in bytes."""
    ratio = TYPICAL_COMPRESSION_RATIO if uri.endswith(COMPRESSED_SUFFIXES) else 1
    return filesystem.get_size_bytes(spark, unquote(uri)) * ratio


def _read_file_prefix(
    spark: SparkSession, uri: str, n_lines: int, numbered: bool
) -> CsvExport:
    """Read about the first ``n_lines`` lines. Large uncompressed reads use parallel byte ranges."""
    pattern = filesystem.pattern_for_uri(uri)
    if n_lines > MAX_HEAD_LINES and not uri.endswith(COMPRESSED_SUFFIXES):
        sample = read_first_lines(spark, uri, _SAMPLED_LINES)
        (avg_line_bytes,) = sample.agg(F.avg(F.octet_length("line_text") + 1)).first()
        n_bytes = math.ceil(n_lines * avg_line_bytes * _BYTE_HEADROOM_FACTOR)
        return CsvExport.from_files(spark, pattern, numbered, first_bytes=n_bytes)
    # A single task reads these lines. Repartition to parallelize parsing, which is much slower.
    lines = read_first_lines(spark, uri, min(n_lines, _MAX_LIMIT)).repartition(
        "line_no"
    )
    return replace(
        CsvExport.from_files(spark, pattern, False), lines=lines, is_numbered=numbered
    )


def iter_file_prefixes(
    spark: SparkSession,
    path: str,
    n_lines: int,
    whole_files: bool = False,
    numbered: bool = True,
) -> Iterator[CsvExport]:
    """Yield CSV prefixes, from about ``n_lines`` lines to all, without opening later files."""
    uris = sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())
    cumulative_sizes = accumulate(_estimate_text_bytes(spark, uri) for uri in uris)

    def read_files(file_uris: Sequence[str], numbered: bool) -> CsvExport:
        return CsvExport.from_files(
            spark, list(map(filesystem.pattern_for_uri, file_uris)), numbered
        )

    n_full_files = 0
    n_bytes = next(cumulative_sizes, None)
    for target_lines in (n_lines * _GROWTH_FACTOR**step for step in count()):
        while n_bytes is not None and n_bytes <= target_lines * _TYPICAL_LINE_BYTES:
            n_full_files = n_full_files + 1
            n_bytes = next(cumulative_sizes, None)
        if n_full_files < len(uris) and not whole_files:
            prefix = _read_file_prefix(
                spark, uris[n_full_files], target_lines, numbered
            )
            yield (
                read_files(uris[:n_full_files], numbered).followed_by(prefix)
                if n_full_files
                else prefix
            )
        elif n_full_files + 1 < len(uris):
            n_full_files = n_full_files + 1
            n_bytes = next(cumulative_sizes)
            yield read_files(uris[:n_full_files], numbered)
        else:
            yield CsvExport.from_files(spark, path, numbered)
            return


def first_records(
    prefixes: Iterable[CsvExport], columns: Mapping[str, str], n: int
) -> DataFrame:
    """Return the given string columns for the first ``n`` records of an export.

    A sort with a limit would shuffle up to ``n`` rows from every task into a single partition.
    Instead, count records per block of lines and sort only the block containing record ``n``.
    """
    checkpoint = IterationCheckpoint()
    block_keys = ["file_id", "block_start"]
    for export in prefixes:
        records = _with_block_start(
            checkpoint.replace(export.records(columns), "beginning"), export.place
        )
        if last_block := _find_group_containing_row(records, block_keys, n):
            block_id = F.struct(*block_keys)
            last_block_id = F.struct(
                *(F.lit(last_block[key]).alias(key) for key in block_keys)
            )
            last_block_df = (
                records.filter(block_id == last_block_id)
                .orderBy(export.place)
                .limit(n - last_block.n_before)
            )
            return (
                records.filter(block_id < last_block_id)
                .union(last_block_df)
                .select(*columns)
            )
    return records.select(*columns)
