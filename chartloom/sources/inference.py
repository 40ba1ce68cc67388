"""Full-scan schema inference for CSV exports that have no declared schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import zero_if_null, total, matches_fully
from chartloom.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from chartloom.functions.times import to_date, parse_timestamp, utc_midnight
from chartloom.sources.export import CsvExport

# Field types as bit flags, so that a column's fields can be aggregated with a bitwise OR.
_INTEGER = 1
_LONG_INTEGER = 2
_FRACTION = 4
_DATE = 8
_INSTANT = 16
_OTHER = 32
# The flags that each inferred type accepts, narrowest type first.
_TYPE_MASKS = {
    "integer": _INTEGER | _LONG_INTEGER,
    "number": _INTEGER | _LONG_INTEGER | _FRACTION,
    "date": _DATE,
    "timestamp": _DATE | _INSTANT,
}


class InferredColumn(NamedTuple):
    """A column's header name, its ``inferred_type``, and whether any integer overflows 64 bits."""

    name: str
    inferred_type: str
    overflows: bool


def _classify_field(field: Column) -> Column:
    fits_in_long = field.try_cast("long").isNotNull()
    integer_flag = F.when(fits_in_long, _INTEGER).otherwise(_LONG_INTEGER)
    number_flag = F.when(matches_fully(field, INTEGER_PATTERN), integer_flag).otherwise(
        _FRACTION
    )
    # Numbers and times start with a sign, decimal point or digit, so most text skips the regexes.
    return (
        F.when(~F.ascii(field).between(ord("+"), ord("9")), _OTHER)
        .when(matches_fully(field, NUMBER_PATTERN), number_flag)
        .when(F.substring(field, 5, 1) != "-", _OTHER)
        .when(parse_timestamp(field).isNotNull(), _INSTANT)
        .when(to_date(field).isNotNull(), _DATE)
        .otherwise(_OTHER)
    )


def _aggregate_type_flags(export: CsvExport) -> DataFrame:
    """Aggregate type flags per column, first by file and position to keep the header join small."""
    fields_df = export.split_records().select(
        "file_id", F.posexplode("fields").alias("place", "field")
    )
    is_populated = ~F.col("field").isin("", *export.null_tokens)
    position_stats_df = fields_df.groupBy("file_id", "place").agg(
        F.count("*").alias("n_cells"),
        F.count_if(is_populated).alias("n_filled"),
        F.bit_or(F.when(is_populated, _classify_field(F.col("field")))).alias("looks"),
    )
    headers_df = export.with_repeats_numbered().column_names()
    names_df = headers_df.select(
        "file_id", F.posexplode("names").alias("place", "column_name")
    )
    column_stats_df = (
        position_stats_df.join(names_df, ["file_id", "place"], "right")
        .groupBy("column_name")
        .agg(
            total("n_cells", F.col("place") == 0).alias("n_leading"),
            total("n_filled").alias("n_filled"),
            zero_if_null(F.bit_or("looks")).alias("looks"),
        )
    )
    inferred_type = F.when(F.col("looks") == 0, "text")
    for type_name, mask in _TYPE_MASKS.items():
        inferred_type = inferred_type.when(
            F.col("looks").bitwiseOR(mask) == mask, type_name
        )
    return column_stats_df.withColumn("inferred_type", inferred_type.otherwise("text"))


def infer_column_types(export: CsvExport) -> DataFrame:
    """Return the export's record count, non-null count and narrowest type for each column.

    Every field is checked, so a single nonconforming value changes the inferred type.
    """
    n_records = F.sum("n_leading").over(Window.partitionBy(F.lit(0))).alias("n_records")
    return _aggregate_type_flags(export).select(
        "column_name", n_records, "n_filled", "inferred_type"
    )


def inferred_columns(export: CsvExport) -> list[InferredColumn]:
    """Return the export's columns with their inferred types, sorted by name."""
    column_stats_df = _aggregate_type_flags(export).filter(
        F.col("column_name").isNotNull()
    )
    return sorted(
        InferredColumn(
            row.column_name, row.inferred_type, bool(row.looks & _LONG_INTEGER)
        )
        for row in column_stats_df.collect()
    )


def _cast_to_inferred_type(text: Column, spec: InferredColumn) -> Column:
    match spec.inferred_type:
        case "integer" if not spec.overflows:
            return text.cast("long")
        case "number":
            return text.cast("double")
        case "date":
            return to_date(text)
        case "timestamp":
            return F.coalesce(parse_timestamp(text), utc_midnight(to_date(text)))
    return text


def read_with_inferred_schema(
    export: CsvExport, columns: list[InferredColumn] | None = None
) -> DataFrame:
    """Read all records of an export with no declared schema. Inference costs an extra scan.

    Integers that overflow 64 bits remain strings, and columns missing from a file are null for
    that file. A duplicate header name becomes ``NAME.1``.

    Args:
        columns: The export's ``inferred_columns``, if already computed.
    """
    specs = {
        f"_raw_{index}": spec
        for index, spec in enumerate(columns or inferred_columns(export))
    }
    headers = {raw_name: spec.name for raw_name, spec in specs.items()}
    raw_df = export.with_repeats_numbered().records(headers, required=False)
    typed_columns = (
        _cast_to_inferred_type(F.col(raw_name), spec).alias(spec.name)
        for raw_name, spec in specs.items()
    )
    return raw_df.select(*typed_columns)
