"""Parse and validate the records of a CSV export against a table schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import column, prevent_filter_pushdown, present
from chartloom.functions.fields import parse_typed_value
from chartloom.schemas import TEXT, Table
from chartloom.session import is_enabled
from chartloom.sources.export import CsvExport

logger = logging.getLogger(__name__)

SKIP_REJECTED = "spark.chartloom.skipRejectedRecords"


class RejectedRecordsError(ValueError):
    """Raised when an export read as a typed table has records that fail schema validation."""

    def __init__(self, table: str, n_rejected: int, reason: str):
        self.n_rejected = n_rejected
        super().__init__(
            f"{n_rejected} records of {table} don't fit its layout, for example: {reason}. Load "
            f"the export with an ingest job, which quarantines them, or set {SKIP_REJECTED}."
        )


def parse_typed_records(
    export: CsvExport, table: Table, allow_short: bool = False
) -> DataFrame:
    """Parse ``whole_records`` into the table's column types and add a rejection ``reason``.

    A record is rejected if its file has a missing or duplicate column, its field count differs from
    the header's, or a field is invalid for its column type. ``reason`` gives the first failure, or
    null for a valid record. With ``allow_short``, missing trailing fields are read as null.
    """
    raw_df = export.whole_records(table.headers())
    typed_fields = [field for field in table.fields if field.data_type != TEXT]
    parse_exprs = (
        parse_typed_value(name, data_type, export.lenient_times).alias(name)
        for name, data_type, _ in typed_fields
    )
    # Parsing in a separate projection also keeps the generated code small enough to compile.
    parsed_df = raw_df.withColumn(
        "_typed", prevent_filter_pushdown(F.struct(*parse_exprs))
    )

    n_fields = F.col("n_fields")
    n_names = F.col("n_names")
    has_wrong_field_count = n_fields > n_names if allow_short else n_fields != n_names
    reason = (
        F.when(present("lacking"), F.format_string("the header lacks %s", "lacking"))
        .when(present("repeated"), F.format_string("the header repeats %s", "repeated"))
        .when(
            has_wrong_field_count,
            F.format_string("%d fields under a header of %d", n_fields, n_names),
        )
    )
    typed_columns = {name: F.col("_typed")[name] for name, _, _ in typed_fields}
    for name, data_type, header in typed_fields:
        parse_failed = column(name).isNotNull() & typed_columns[name].isNull()
        reason = reason.when(
            parse_failed, f"{header} is not a valid {data_type.simpleString()}"
        )
    return parsed_df.withColumns({**typed_columns, "reason": reason}).drop("_typed")


def read_validated_records(export: CsvExport, table: Table) -> DataFrame:
    """Scan an export to validate every record, then return its typed rows.

    Raises ``RejectedRecordsError`` if any record is invalid. If the session sets
    ``spark.chartloom.skipRejectedRecords``, they are instead dropped and counted in a warning.
    """
    parsed_df = parse_typed_records(export, table)
    sample_reason = F.min(
        F.format_string("%s in file %s", "reason", F.col("file_id").cast("string"))
    )
    n_rejected, reason = (
        parsed_df.filter(present("reason")).agg(F.count("*"), sample_reason).first()
    )
    if n_rejected:
        if not is_enabled(export.lines.sparkSession, SKIP_REJECTED):
            raise RejectedRecordsError(table.name, n_rejected, reason)
        logger.warning(
            "Skipping %d records of %s, for example: %s", n_rejected, table.name, reason
        )
    return parsed_df.filter(F.col("reason").isNull()).select(
        *map(column, table.columns)
    )
