"""Date and timestamp expressions in UTC.

Spark's built-in conversions between dates and timestamps use the session time zone. These use
epoch seconds instead, so results do not depend on where the job runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column, matches_fully

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}?"
_LENIENT_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:\.[0-9]{{1,9}})?{_ZONE_PATTERN}?)?"
)
_DATE_LENGTH = len("YYYY-MM-DD")
_LENGTH_WITHOUT_ZONE = len("YYYY-MM-DDThh:mm:ss")


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(column(timestamp)) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def _epoch_seconds(date: Column) -> Column:
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(_epoch_seconds(column(date)))


def to_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null for other formats and invalid dates."""
    return F.when(matches_fully(text, _DATE_PATTERN), column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DDThh:mm:ss`` timestamp; null for other formats and invalid times.

    Accepts an optional ``Z`` suffix or an offset such as ``+05:30``, and defaults to UTC.
    """
    text = column(text)
    utc_text = F.when(
        F.octet_length(text) == _LENGTH_WITHOUT_ZONE, F.concat(text, F.lit("Z"))
    )
    return F.when(
        matches_fully(text, _TIMESTAMP_PATTERN),
        utc_text.otherwise(text).try_cast("timestamp_ltz"),
    )


def parse_timestamp_lenient(text: ColumnOrName) -> Column:
    """Parse a timestamp, accepting more formats than ``parse_timestamp``.

    Also accepts a space in place of ``T``, up to nine digits of fractional seconds (truncated to
    microseconds), and date-only strings (interpreted as midnight UTC).
    """
    text = column(text)
    suffix = (
        F.when(F.octet_length(text) == _DATE_LENGTH, "T00:00:00Z")
        .when(text.rlike(rf"{_ZONE_PATTERN}\z"), "")
        .otherwise("Z")
    )
    matches_format = matches_fully(text, _LENIENT_TIMESTAMP_PATTERN)
    return F.when(matches_format, F.concat(text, suffix).try_cast("timestamp_ltz"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DDThh:mm:ssZ``, adding six fractional digits if nonzero."""
    timestamp = column(timestamp)

    def format_utc(seconds_format: str) -> Column:
        options = {
            "timeZone": "UTC",
            "timestampFormat": f"yyyy-MM-dd'T'HH:mm:{seconds_format}XXX",
        }
        return F.to_csv(F.struct(timestamp), options)

    is_whole_second = F.unix_micros(timestamp) % 1_000_000 == 0
    return F.when(is_whole_second, format_utc("ss")).when(
        ~is_whole_second, format_utc("ss.SSSSSS")
    )


def age_in_years(birthdate: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the age in completed years on ``as_of_date``; null if that date is before birth.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    birthdate = column(birthdate)
    as_of_date = column(as_of_date)

    def as_yyyymmdd(date: Column) -> Column:
        return (
            F.year(date).cast("long") * 10_000
            + F.month(date) * 100
            + F.dayofmonth(date)
        )

    years = F.floor((as_yyyymmdd(as_of_date) - as_yyyymmdd(birthdate)) / 10_000)
    return F.when(as_of_date >= birthdate, years.cast("int"))
