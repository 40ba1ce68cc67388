"""Locate and read a table in a data directory, in any supported format.

For a table ``NAME``, the directory may contain:

- ``NAME.parquet``: typed rows, in a file or a directory. IDs are assumed to be unique.
- ``NAME.N.buckets``: typed rows in N buckets, as written by ``bucket_records``.
- ``NAME/``: the output of an ingestion job, or a directory of CSV files.
- ``NAME.csv``: a CSV file with a header.
- ``NAME_csv.parquet``: CSV files archived as one row per line.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom import filesystem
from chartloom.functions.columns import zero_if_null
from chartloom.functions.fields import has_odd_quotes
from chartloom.operators.joins import require_unique
from chartloom.schemas import ENCOUNTERS, OBSERVATIONS, PATIENTS, Table
from chartloom.session import is_enabled
from chartloom.sources.beginnings import iter_archive_prefixes, iter_file_prefixes
from chartloom.sources.buckets import (
    BUCKET_KEYS,
    find_bucket_path,
    read_buckets,
    remove_salt,
)
from chartloom.sources.export import MULTILINE_CSV, CsvExport
from chartloom.sources.loaded import LoadedTable
from chartloom.sources.records import read_validated_records
from chartloom.sources.store import JobOutputs
from chartloom.sources.text_files import read_first_lines
from chartloom.workspace import run_concurrently

logger = logging.getLogger(__name__)

LENIENT_TIMES = "spark.chartloom.lenientTimes"
NULL_TOKENS = "spark.chartloom.nullTokens"

# Number of lines sampled from an export to detect a CSV dialect mismatch.
_SAMPLE_LINES = 20_000


class HealthRecords(NamedTuple):
    """Observations reference encounters, and both reference patients, all many-to-one."""

    patients: DataFrame
    encounters: DataFrame
    observations: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return self._asdict()


def parquet_path(data_dir: str, table: Table) -> str:
    """Return the path of a table's typed Parquet data."""
    return f"{data_dir}/{table.name}.parquet"


def is_curated(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the table is stored as typed rows. Other formats may contain duplicates."""
    has_parquet = filesystem.exists(spark, parquet_path(data_dir, table))
    return has_parquet or find_bucket_path(spark, data_dir, table) is not None


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether the data directory contains the table in any format."""
    paths = (
        f"{data_dir}/{table.name}{suffix}" for suffix in ("", ".csv", "_csv.parquet")
    )
    return is_curated(spark, data_dir, table) or any(
        map(partial(filesystem.exists, spark), paths)
    )


def write_typed(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a table as Parquet and read it back. The table must not already exist."""
    path = f"{data_dir}/{name}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal_pattern(path)
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a typed table. CSV exports must pass ``read_validated_records`` to prevent data loss."""
    if bucket_path := find_bucket_path(spark, data_dir, table):
        return remove_salt(read_buckets(spark, bucket_path, table), table)
    if is_curated(spark, data_dir, table):
        return spark.read.schema(table.schema).parquet(parquet_path(data_dir, table))
    loaded_table = LoadedTable(JobOutputs(spark, data_dir), table)
    if loaded_table.stored.exists():
        return loaded_table.accepted()
    return read_validated_records(open_export(spark, data_dir, table), table)


def read_keyed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table to join on ``id``, checking for duplicate keys unless it is curated."""
    df = read_table(spark, data_dir, table)
    if not is_curated(spark, data_dir, table):
        require_unique(df, ["id"], table.name)
    return df


def read_records(
    spark: SparkSession, data_dir: str, keyed: bool = False
) -> HealthRecords:
    """Read the three health record tables. With ``keyed``, require unique join keys."""
    read_fn = read_keyed if keyed else read_table
    return HealthRecords(
        read_fn(spark, data_dir, PATIENTS),
        read_fn(spark, data_dir, ENCOUNTERS),
        read_table(spark, data_dir, OBSERVATIONS),
    )


def read_join_inputs(
    spark: SparkSession, data_dir: str, keyed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the encounters and observations for a ``lookup`` join.

    Bucketed tables are returned as stored, so projections must keep their
    ``bucket_salt_columns``. The lookup then needs no shuffle.
    """
    paths = {table: find_bucket_path(spark, data_dir, table) for table in BUCKET_KEYS}
    if all(paths.values()):
        return tuple(read_buckets(spark, path, table) for table, path in paths.items())
    encounters = (read_keyed if keyed else read_table)(spark, data_dir, ENCOUNTERS)
    return encounters, read_table(spark, data_dir, OBSERVATIONS)


def read_records_for_join(spark: SparkSession, data_dir: str) -> HealthRecords:
    """Read the patients along with the two tables from ``read_join_inputs``."""
    return HealthRecords(
        read_table(spark, data_dir, PATIENTS), *read_join_inputs(spark, data_dir)
    )


def export_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path of a table's CSV export."""
    candidates = [f"{table.name}_csv.parquet", f"{table.name}.csv"]
    if not JobOutputs(spark, data_dir).table(table.name).exists():
        candidates.append(table.name)
    for name in candidates:
        if filesystem.exists(spark, f"{data_dir}/{name}"):
            return f"{data_dir}/{name}"
    raise FileNotFoundError(
        f"{data_dir} holds no export of {table.name}; tried {candidates}."
    )


def is_archive(path: str) -> bool:
    """Return whether an export path points to archived lines rather than CSV files."""
    return path.endswith("_csv.parquet")


def open_export(
    spark: SparkSession, data_dir: str, table: Table, numbered: bool = False
) -> CsvExport:
    """Open a table's CSV export from files or archived lines, using the session's CSV dialect.

    With ``numbered``, records include ``line_no``. For files, this requires an extra scan.
    """
    path = export_path(spark, data_dir, table)
    if is_archive(path):
        return in_session_dialect(CsvExport.from_archive(spark, path))
    open_task = partial(CsvExport.from_files, spark, path, numbered)
    export, _ = run_concurrently(
        spark, open_task, partial(_warn_on_unclosed_quotes, spark, path)
    )
    return in_session_dialect(export)


def _warn_on_unclosed_quotes(spark: SparkSession, path: str) -> None:
    """Warn if multiline CSV is disabled but unclosed quotes in a sample suggest it is needed."""
    if not is_enabled(spark, MULTILINE_CSV):
        first_file = min(
            spark.read.text(path, recursiveFileLookup=True).inputFiles(), default=None
        )
        has_unclosed_quote = has_odd_quotes("line_text")
        if (
            first_file
            and not read_first_lines(spark, first_file, _SAMPLE_LINES)
            .filter(has_unclosed_quote)
            .isEmpty()
        ):
            message = "Lines of %s leave a quote open. If its fields hold line breaks, set %s."
            logger.warning(message, path, MULTILINE_CSV)


def iter_export_prefixes(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    n_lines: int,
    numbered: bool = False,
) -> Iterator[CsvExport]:
    """Iterate over growing prefixes of ``open_export``, from about ``n_lines`` to all lines."""
    path = export_path(spark, data_dir, table)
    # Truncating a file could split a multiline record.
    whole_files = is_enabled(spark, MULTILINE_CSV)
    if is_archive(path):
        return map(
            in_session_dialect, iter_archive_prefixes(spark, path, n_lines, whole_files)
        )
    return map(
        in_session_dialect,
        iter_file_prefixes(spark, path, n_lines, whole_files, numbered),
    )


def in_session_dialect(export: CsvExport) -> CsvExport:
    """Apply the session's settings for null tokens, time parsing and multiline records."""
    spark = export.lines.sparkSession
    if is_enabled(spark, MULTILINE_CSV):
        export = export.with_multiline_records()
    if is_enabled(spark, LENIENT_TIMES):
        export = export.with_lenient_times()
    return export.with_null_tokens(
        *filter(None, spark.conf.get(NULL_TOKENS, "").split(","))
    )


def open_exports(
    spark: SparkSession, data_dir: str, *tables: Table, numbered: bool = False
) -> list[CsvExport]:
    """Open the CSV exports of several tables concurrently."""
    open_tasks = (
        partial(open_export, spark, data_dir, table, numbered) for table in tables
    )
    return run_concurrently(spark, *open_tasks)


def files_version(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file in ``paths`` is added, removed or rewritten."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zero_if_null(digest))).first()[0]


def export_version(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Return the ``files_version`` of the given tables' exports."""
    return files_version(
        spark, *(export_path(spark, data_dir, table) for table in tables)
    )
