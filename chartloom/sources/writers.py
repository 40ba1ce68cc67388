"""Write tables in data interchange formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.numbers import is_finite, format_plain_decimal
from chartloom.functions.times import format_timestamp
from chartloom.schemas import Table
from chartloom.sources.export import CsvExport

# Uncompressed RFC 4180 files with headers and untrimmed text.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "compression": "none",
    "lineSep": "\n",
    # The writer quotes a first field that starts with the comment character, so use a character
    # that already requires quoting.
    "comment": '"',
}
PARQUET_WRITE_OPTIONS = {"parquet.enable.dictionary": True, "compression": "zstd"}

_LINES_PER_PART = 250_000
# Limit the size of compressed files because each is read by a single task.
RECORDS_PER_COMPRESSED_FILE = 500_000


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format all timestamp columns for export: in UTC, with microseconds when nonzero."""
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns({name: format_timestamp(name) for name in timestamp_columns})


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV with ``CSV_WRITE_OPTIONS`` and optional compression. ``path`` must not exist."""
    writer = format_timestamps(df).write.options(**CSV_WRITE_OPTIONS)
    if compression != "none":
        writer.options(
            compression=compression, maxRecordsPerFile=RECORDS_PER_COMPRESSED_FILE
        )
    writer.csv(path)


def normalize_for_export(df: DataFrame) -> DataFrame:
    """Replace empty strings and non-finite doubles with null to match their CSV representation."""
    validators = {"string": lambda column: column != "", "double": is_finite}
    checks = {
        name: validators[dtype](F.col(name))
        for name, dtype in df.dtypes
        if dtype in validators
    }
    return df.withColumns(
        {name: F.when(check, F.col(name)) for name, check in checks.items()}
    )


def write_export(
    df: DataFrame, path: str, table: Table, compression: str = "none"
) -> None:
    """Write a CSV export with the table's headers and doubles in plain decimal notation."""
    decimals = {
        name: format_plain_decimal(name)
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    formatted = normalize_for_export(df).withColumns(decimals).select(*table.columns)
    write_csv(formatted.toDF(*table.headers().values()), path, compression)


def partition_csv_lines(
    export: CsvExport, lines_per_part: int = _LINES_PER_PART
) -> DataFrame:
    """Partition archived lines by ``file_id`` and ``part``, sorted for writing as text.

    Each file is written by one task, so large files are split into parts that repeat the header.
    """
    part_key = ["file_id", "part"]
    part = F.floor(F.col("line_no") / lines_per_part).alias("part")
    headers = (
        export.lines.select("file_id", part)
        .distinct()
        .join(export.headers, "file_id")
        .withColumnsRenamed({"header_no": "line_no", "header_text": "line_text"})
    )
    lines = export.record_lines().select("*", part).unionByName(headers)
    return (
        lines.repartition(*part_key)
        .sortWithinPartitions(*part_key, "line_no")
        .drop("line_no")
    )


def archived_file_id(path: Column) -> Column:
    """Extract the archive ``file_id`` from a path written from ``partition_csv_lines`` output."""
    return F.regexp_extract(path, r"/file_id=(-?\d+)/part=[^/]+/[^/]+\z", 1).cast(
        "long"
    )
