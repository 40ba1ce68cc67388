"""Read CSV exports whose column order may differ between files.

Spark's CSV reader applies one file's header to every file by position, which silently swaps
columns when the order differs. This module joins each line to its own file's header instead.
Files of any size are split across tasks.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, prevent_filter_pushdown, total
from chartloom.functions.fields import (
    parse_field_text,
    split_fields,
    split_leading_fields,
)
from chartloom.operators.lookup import ROW_OVERHEAD_BYTES, lookup, row_bytes
from chartloom.session import is_enabled
from chartloom.sources.multiline import join_continued_lines
from chartloom.sources.text_files import TextFiles

MULTILINE_CSV = "spark.chartloom.multilineCsv"

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

_BYTE_ORDER_MARK = r"\A\uFEFF"
_NUMBER_BYTES = 8
# Truncating a line costs a search, worthwhile if only this leading fraction of fields is needed.
_EARLY_FRACTION = 0.6


@dataclass(frozen=True)
class CsvExport:
    """The CSV files exported for a single table.

    Attributes:
        lines: ``file_id``, ``line_no`` and ``line_text``, one row per line.
        headers: ``file_id``, ``header_no`` and ``header_text``, one row per file.
        n_files: Number of rows in ``headers``.
        key_bytes: Estimated broadcast size of the file ids, in bytes.
        is_numbered: Whether ``line_no`` is the exact line number or only monotonically increasing.
        null_tokens: Strings to parse as null. By default only empty fields are null, because
            ``None`` and ``NA`` are valid values.
        lenient_times: Whether to accept all formats supported by ``parse_timestamp_lenient``.
        numbers_repeats: Whether to rename duplicate header names to ``NAME.1`` and so on.
    """

    lines: DataFrame
    headers: DataFrame
    n_files: int
    key_bytes: int
    is_numbered: bool = True
    null_tokens: tuple[str, ...] = ()
    lenient_times: bool = False
    numbers_repeats: bool = False

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "CsvExport":
        """Build an export from one row per line. Each file's lowest-numbered line is its header."""
        files = lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
        n_files, key_bytes, max_header_no = files.agg(
            F.count("*"), total(row_bytes(files)), F.max("header_no")
        ).first()
        # Predicate pushdown lets the scan skip nearly all of the text.
        headers = (
            lines.filter(F.col("line_no") <= F.lit(max_header_no))
            .groupBy("file_id")
            .agg(
                F.min("line_no").alias("header_no"),
                F.min_by("line_text", "line_no").alias("header_text"),
            )
        )
        return cls(lines, headers, n_files, key_bytes)

    @classmethod
    def from_archive(cls, spark: SparkSession, path: str) -> "CsvExport":
        """Read an export whose lines are stored as Parquet."""
        return cls.from_lines(spark.read.schema(LINE_SCHEMA).parquet(path))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        paths: str | Sequence[str],
        numbered: bool = True,
        line_end: str | None = None,
        first_bytes: int | None = None,
    ) -> "CsvExport":
        """Read an export from CSV files, directories or glob patterns, using paths as file ids.

        Args:
            numbered: Whether to compute exact line numbers, which requires an extra scan.
            line_end, first_bytes: See ``TextFiles``. If the session enables multiline CSV, only a
                line feed terminates a line, so carriage returns can be preserved as data.
        """
        is_multiline = is_enabled(spark, MULTILINE_CSV)
        files = TextFiles(spark, paths, "\n" if is_multiline else line_end, first_bytes)
        headers = files.first_lines().select(
            "file_id",
            F.lit(1).alias("header_no"),
            F.col("line_text").alias("header_text"),
        )
        key_bytes = sum(len(uri) + ROW_OVERHEAD_BYTES for uri in files.uris)
        lines = (
            files.numbered_lines()
            if numbered or is_multiline
            else files.ordered_lines()
        )
        return cls(lines, headers, len(files.uris), key_bytes, numbered)

    @property
    def place(self) -> str:
        """The column that orders a file's records: ``line_no`` if exact, else ``line_order``."""
        return "line_no" if self.is_numbered else "line_order"

    def followed_by(self, other: "CsvExport") -> "CsvExport":
        """Return the union of this export and ``other``."""
        return replace(
            self,
            lines=self.lines.union(other.lines),
            headers=self.headers.union(other.headers),
            n_files=self.n_files + other.n_files,
            key_bytes=self.key_bytes + other.key_bytes,
            is_numbered=self.is_numbered and other.is_numbered,
        )

    def with_lenient_times(self) -> "CsvExport":
        """Return a copy that also accepts other common ISO timestamp formats."""
        return replace(self, lenient_times=True)

    def with_null_tokens(self, *tokens: str) -> "CsvExport":
        """Return a copy that parses the given tokens as null."""
        return replace(self, null_tokens=tokens)

    def with_multiline_records(self) -> "CsvExport":
        """Return a copy that allows line breaks in quoted fields, at the cost of extra scans.

        A record's trailing carriage return is treated as part of its line terminator.
        """
        return replace(
            self, lines=join_continued_lines(self.lines)
        ).without_final_returns()

    def without_final_returns(self) -> "CsvExport":
        """Return a copy without the trailing carriage returns left by splitting on line feeds."""
        lines = _strip_trailing_cr(self.lines, "line_text")
        headers = _strip_trailing_cr(self.headers, "header_text")
        return replace(self, lines=lines, headers=headers)

    def with_repeats_numbered(self) -> "CsvExport":
        """Return a copy that adds numeric suffixes to duplicate header names."""
        return replace(self, numbers_repeats=True)

    def mentioning(self, value: str) -> "CsvExport":
        """Prefilter to lines in which some field could equal ``value``.

        A substring search is far cheaper than splitting. The caller must still check the field.
        """
        longest_part = max(value.split('"'), key=len)
        return replace(
            self, lines=self.lines.filter(F.col("line_text").contains(longest_part))
        )

    def column_names(self) -> DataFrame:
        """Return ``file_id``, ``header_no`` and the parsed header ``names`` for each file."""
        fields = split_fields(F.regexp_replace("header_text", _BYTE_ORDER_MARK, ""))
        names = F.transform(fields, lambda field: parse_field_text(field))
        names_df = self.headers.select("file_id", "header_no", names.alias("names"))
        return (
            names_df.withColumn("names", _number_duplicate_names("names"))
            if self.numbers_repeats
            else names_df
        )

    def record_lines(self, **header_exprs: Column) -> DataFrame:
        """Return non-empty data lines with any numeric columns derived from their header names."""
        header_df = self.column_names().withColumns(header_exprs).drop("names")
        estimated_bytes = (
            self.key_bytes + self.n_files * len(header_exprs) * _NUMBER_BYTES
        )
        non_empty_df = self.lines.filter(F.col("line_text") != "")
        joined_df = lookup(
            non_empty_df,
            header_df,
            ["file_id"],
            "inner",
            dimension_bytes=estimated_bytes,
            fact_keys=self.lines.select("file_id"),
        )
        return joined_df.filter(F.col("line_no") > F.col("header_no")).drop("header_no")

    def split_records(self, **header_exprs: Column) -> DataFrame:
        """Return ``record_lines`` with a ``fields`` array in the source file's column order."""
        lines = self.record_lines(**header_exprs)
        return lines.withColumn(
            "fields", prevent_filter_pushdown(split_fields("line_text"))
        )

    def records(self, columns: Mapping[str, str], required: bool = True) -> DataFrame:
        """Return one row per record, with a string column for each ``name: header`` in ``columns``.

        Fields missing from a record are null. A missing or duplicate header fails the read unless
        ``required`` is false, in which case a missing header yields null and a duplicate resolves
        to its first occurrence. Rows also include ``file_id`` and the column named by ``place``.
        If all requested fields are near the start of a line, the remainder is not split.
        """
        positions = _places(columns, required)
        requested_headers = F.lit(list(columns.values()))
        max_position = F.array_max(
            F.transform(requested_headers, lambda name: F.array_position("names", name))
        )
        n_leading = F.when(
            max_position <= F.size("names") * _EARLY_FRACTION, max_position.cast("int")
        )
        lines = self.record_lines(n_leading=n_leading, **positions)
        line_prefix = F.call_function(
            "substring_index", "line_text", F.lit(","), "n_leading"
        )
        parsed_df = lines.withColumn(
            "head", F.coalesce(line_prefix, "line_text")
        ).withColumn(
            "fields", prevent_filter_pushdown(split_leading_fields("line_text", "head"))
        )
        return parsed_df.select(*self._origin(), *self._texts(columns, positions))

    def whole_records(self, columns: Mapping[str, str]) -> DataFrame:
        """Return ``records`` with ``line_text`` and columns for detecting malformed records.

        ``n_fields`` and ``n_names`` are the field counts of the record and its header. ``lacking``
        and ``repeated`` hold the first requested header that is missing or duplicated, respectively.
        """
        positions = _places(columns, required=False)
        requested_headers = F.lit(list(columns.values()))
        counts = F.transform(
            requested_headers, lambda name: F.least(_count_occurrences(name), F.lit(2))
        )
        error_positions = {
            error: (F.array_position(counts, count) - 1).cast("int")
            for error, count in {"lacking": 0, "repeated": 2}.items()
        }
        parsed_df = self.split_records(
            n_names=F.size("names"), **error_positions, **positions
        )
        error_cols = (
            F.get(requested_headers, error).alias(error) for error in error_positions
        )
        validation_cols = [
            "line_text",
            F.size("fields").alias("n_fields"),
            "n_names",
            *error_cols,
        ]
        return parsed_df.select(
            *self._origin(), *validation_cols, *self._texts(columns, positions)
        )

    def _origin(self) -> list[Column]:
        return [F.col("file_id"), F.col("line_no").alias(self.place)]

    def _texts(
        self, names: Iterable[str], position_cols: Iterable[str]
    ) -> list[Column]:
        return [
            parse_field_text(F.get("fields", position_col), self.null_tokens).alias(
                name
            )
            for name, position_col in zip(names, position_cols)
        ]


def _strip_trailing_cr(lines: DataFrame, name: str) -> DataFrame:
    text = F.col(name)
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    return lines.withColumn(name, stripped.otherwise(text))


def _count_occurrences(name: Column, names: ColumnOrName = "names") -> Column:
    return F.size(F.filter(names, lambda x: x == name))


def _number_duplicate_names(names: str) -> Column:
    def deduplicate_name(name: Column, index: Column) -> Column:
        n_previous = _count_occurrences(name, F.slice(names, 1, index))
        return F.when(n_previous > 0, F.concat_ws(".", name, n_previous)).otherwise(
            name
        )

    return F.transform(names, deduplicate_name)


def _places(columns: Mapping[str, str], required: bool) -> dict[str, Column]:
    """Return each requested header's zero-based position, or -1 if missing and not required."""

    def find_position(header: str) -> Column:
        position = (F.array_position("names", header) - 1).cast("int")
        if not required:
            return position
        file_id = F.col("file_id").cast("string")
        reason = F.when(position < 0, "lacks").otherwise("repeats")
        error_message = F.format_string(
            "The header of file %s %s %s.", file_id, reason, F.lit(header)
        )
        return F.when(_count_occurrences(F.lit(header)) == 1, position).otherwise(
            F.raise_error(error_message)
        )

    return {
        f"_place_{index}": find_position(header)
        for index, header in enumerate(columns.values())
    }
