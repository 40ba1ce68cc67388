"""Typed tables loaded from CSV, each stored together with its quarantined records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chartloom import filesystem
from chartloom.functions.columns import column
from chartloom.operators.frames import empty_frame
from chartloom.schemas import LONG, TEXT, Table
from chartloom.sources.export import CsvExport
from chartloom.sources.records import parse_typed_records
from chartloom.sources.store import JobOutputs

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
RECOVERED = "recovered"

_LINE_KEY = ["file_id", "line_no"]
_PROVENANCE = {
    "file_id": TEXT,
    "line_no": LONG,
    "raw_text": TEXT,
    "reason": TEXT,
    "outcome": TEXT,
}


class LoadedTable:
    """A typed table and its quarantine.

    Both live in one stored table, partitioned by ``outcome``. An export is therefore parsed only
    once, and the two are written atomically. Exports must include line numbers.
    """

    def __init__(self, outputs: JobOutputs, table: Table):
        self._table = table
        provenance_fields = [
            StructField(name, data_type) for name, data_type in _PROVENANCE.items()
        ]
        self._schema = StructType([*table.schema, *provenance_fields])
        self.stored = outputs.table(
            table.name, schema=self._schema, partition_by=["outcome"]
        )

    def replace(self, export: CsvExport, label: str = "") -> None:
        """Load an export, replacing all previously loaded data."""
        self.stored.replace(
            self._sorted_out(parse_typed_records(export, self._table), ACCEPTED), label
        )

    def append(self, export: CsvExport, label: str) -> None:
        """Append an export, unless a load with this label has already been committed."""
        self.stored.append(
            self._sorted_out(parse_typed_records(export, self._table), ACCEPTED), label
        )

    def replay(self, export: CsvExport) -> DataFrame:
        """Reparse quarantined records, allowing missing trailing fields and lenient time formats.

        Records that are now valid move from the quarantine to the typed table exactly once. Only
        the export's headers are read. Returns the ``parse_typed_records`` result of the replay.
        """
        file_id = F.col("file_id").cast(export.lines.schema["file_id"].dataType)
        lines_df = self._with_outcome(QUARANTINED).select(
            file_id, "line_no", F.col("raw_text").alias("line_text")
        )
        lenient_export = replace(
            export, lines=lines_df, is_numbered=True
        ).with_lenient_times()
        reparsed_df = parse_typed_records(lenient_export, self._table, allow_short=True)
        valid_df = self._sorted_out(
            reparsed_df.filter(F.col("reason").isNull()), RECOVERED
        )
        newly_recovered_df = valid_df.join(
            self._with_outcome(RECOVERED), _LINE_KEY, "left_anti"
        )
        self.stored.append_any(
            newly_recovered_df.select(*map(column, valid_df.columns))
        )
        return reparsed_df

    def records(self) -> DataFrame:
        """Return all loaded records with their source file, line number and ``outcome``."""
        if self.stored.exists():
            return self.stored.read()
        return empty_frame(self.stored.spark, self._schema)

    def accepted(self) -> DataFrame:
        """Return the accepted and recovered records as a typed table."""
        return self._with_outcome(ACCEPTED, RECOVERED).select(
            *map(column, self._table.columns)
        )

    def accepted_in(self, files: Sequence[str]) -> DataFrame:
        """Read the accepted and recovered records from the given data files."""
        accepted_paths = [
            path for path in files if f"/outcome={QUARANTINED}/" not in path
        ]
        reader = self.stored.spark.read.schema(self._table.schema)
        return reader.parquet(*map(filesystem.literal_pattern, accepted_paths))

    def quarantined(self) -> DataFrame:
        """Return records still in quarantine with their source, raw text and rejection reason."""
        rejected_df = self._with_outcome(QUARANTINED).select(
            *_LINE_KEY, "raw_text", "reason"
        )
        return rejected_df.join(self._with_outcome(RECOVERED), _LINE_KEY, "left_anti")

    def _with_outcome(self, *outcomes: str) -> DataFrame:
        return self.records().filter(F.col("outcome").isin(*outcomes))

    def _sorted_out(self, df: DataFrame, valid_outcome: str) -> DataFrame:
        is_rejected = F.col("reason").isNotNull()
        return df.select(
            *map(column, self._table.columns),
            F.col("file_id").cast("string"),
            "line_no",
            F.when(is_rejected, F.col("line_text")).alias("raw_text"),
            "reason",
            F.when(is_rejected, QUARANTINED).otherwise(valid_outcome).alias("outcome"),
        )
