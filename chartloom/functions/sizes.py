"""Logical sizes of values in an uncompressed columnar layout, independent of file format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from chartloom.functions.columns import ColumnOrName, column, zero_if_null

# String columns store a start offset for every row, including nulls.
OFFSET_BYTES = 4
_FIXED_BYTES = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    LongType: 8,
    DoubleType: 8,
    DecimalType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
}


def text_bytes(text: ColumnOrName) -> Column:
    """Return a string's UTF-8 byte length plus the offset size, which also applies to nulls."""
    return zero_if_null(F.octet_length(column(text))).cast("long") + OFFSET_BYTES


def fixed_bytes(field: StructField) -> int | None:
    """Return the byte width of a fixed-width field, or None for variable-width types."""
    return _FIXED_BYTES.get(type(field.dataType))


def cell_bytes(field: StructField) -> Column:
    """Return the byte size of each column value. Variable-width types are measured as strings."""
    width = fixed_bytes(field)
    if width is None:
        return text_bytes(column(field.name).cast("string"))
    return F.lit(width).cast("long")


def dictionary_index_bytes(n_entries: ColumnOrName) -> Column:
    """Return the byte width of the signed index needed to dictionary-encode ``n_entries``."""
    n_entries = column(n_entries)
    return F.when(n_entries < 127, 1).when(n_entries < 32_767, 2).otherwise(4)
