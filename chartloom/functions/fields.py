"""Split CSV lines into fields and parse fields into typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from chartloom.functions.columns import ColumnOrName, column, matches_fully
from chartloom.functions.numbers import INTEGER_PATTERN, to_number
from chartloom.functions.times import to_date, parse_timestamp, parse_timestamp_lenient

# Matches a field and its trailing comma, capturing the field without its outer quotes.
_FIELD_PATTERN = r'"?((?<=")[^"]*(?:""[^"]*)*+|[^,]*)"?,'


def split_fields(line: ColumnOrName) -> Column:
    """Split an RFC 4180 line into fields, stripping outer quotes but leaving inner ones doubled.

    ``from_csv`` needs the number of fields in advance, and is much slower on lines without quotes.
    """
    return split_leading_fields(line, head=line)


def split_leading_fields(line: ColumnOrName, head: ColumnOrName) -> Column:
    """Extract at least the fields in ``head``, a prefix of the line that ends at a comma.

    If the prefix has no quotes, all its commas are delimiters and the rest of the line is skipped.
    """
    line, head = column(line), column(head)
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(head.contains('"'), regex_fields).otherwise(F.split(head, ","))


def has_odd_quotes(line: ColumnOrName) -> Column:
    """Return whether a line has unbalanced quotes, i.e. opens or closes a multiline field."""
    line = column(line)
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def parse_field_text(field: Column, null_tokens: Sequence[str] = ()) -> Column:
    """Unescape doubled quotes in a split field; null if it is empty or one of ``null_tokens``."""
    text = F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))
    return F.when(~field.isin(*null_tokens), text) if null_tokens else text


def parse_typed_value(
    text: ColumnOrName, data_type: DataType, lenient_timestamps: bool = False
) -> Column:
    """Parse a string as ``data_type``; null if it is invalid or the cast would drop digits."""
    text = column(text)
    match data_type:
        case StringType():
            return text
        case DateType():
            return to_date(text)
        case TimestampType():
            return (
                parse_timestamp_lenient(text)
                if lenient_timestamps
                else parse_timestamp(text)
            )
        case DoubleType():
            return to_number(text)
        case IntegralType():
            digits = F.regexp_extract(text, rf"\A({INTEGER_PATTERN})(?:\.0*+)?\z", 1)
            return digits.try_cast(data_type)
        case DecimalType(scale=scale):
            fits_scale = matches_fully(
                text, rf"[+-]?[0-9]*+(?:\.[0-9]{{0,{scale}}}+0*+)?"
            )
            return F.when(fits_scale, text.try_cast(data_type))
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}.")
