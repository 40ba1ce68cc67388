"""Lossless dictionary encoding of string columns.

The dictionaries for all columns share one table of ``column_name``, ``entry_text`` and
``entry_no``. Codes are dense and start at 0 in each column. Nulls have no entry and stay null.
"""

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import zero_if_null, present
from chartloom.functions.sizes import OFFSET_BYTES, dictionary_index_bytes, text_bytes
from chartloom.operators.frames import constant_rows, union_all
from chartloom.operators.lookup import lookup, row_bytes
from chartloom.operators.narrowing import build_join_prefilter
from chartloom.operators.numbering import with_position
from chartloom.operators.profiling import cells, column_sizes, column_value_counts

CODE_SUFFIX = "_no"

_ENTRY_COLUMNS = ["column_name", "entry_text"]
# String lengths of dates and timestamps as formatted in an export.
_DATE_TEXT_BYTES = len("YYYY-MM-DD")
_TIME_TEXT_BYTES = len("YYYY-MM-DDThh:mm:ssZ")


def distinct_entries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values and ``n_rows``, without assigning codes."""
    return column_value_counts(df, columns).filter(present("entry_text"))


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign codes to each column's distinct values in binary sort order, and count their rows."""
    entries = distinct_entries(df, columns)
    numbered = with_position(
        entries, ["entry_text"], "entry_no", within=["column_name"]
    )
    return numbered.select(*_ENTRY_COLUMNS, "entry_no", "n_rows")


def new_entries(
    dictionaries: DataFrame, df: DataFrame, columns: Sequence[str], arrival: str
) -> DataFrame:
    """Return entries for unseen values in ``df``, with codes continuing from the last one used.

    Codes are assigned in order of ``first_arrival``, the value's minimum ``arrival``, and then
    text. Loading batches incrementally or all at once therefore produces the same codes.
    """
    incoming = (
        cells(df, columns, keep=[arrival])
        .filter(present("entry_text"))
        .groupBy(*_ENTRY_COLUMNS)
        .agg(F.min(arrival).alias("first_arrival"))
    )
    existing = dictionaries.transform(
        build_join_prefilter(incoming.select(*_ENTRY_COLUMNS))
    )
    unseen = incoming.join(existing, _ENTRY_COLUMNS, "left_anti")
    numbered = with_position(
        unseen, ["first_arrival", "entry_text"], "position", within=["column_name"]
    )
    entry_counts = dictionaries.groupBy("column_name").agg(
        F.count("*").alias("n_entries")
    )
    entry_no = zero_if_null("n_entries") + F.col("position")
    return lookup(numbered, entry_counts, ["column_name"]).select(
        *_ENTRY_COLUMNS, entry_no.alias("entry_no"), "first_arrival"
    )


def _key_counts(entries: DataFrame, given: str) -> DataFrame:
    """Return row counts per key. Null has no entry or count, so always treat it as a hot key."""
    nulls = constant_rows(entries.sparkSession, [{"n_rows": sys.maxsize}])
    return union_all([entries.select(given, "n_rows"), nulls])


def _map_through_dictionaries(
    df: DataFrame,
    dictionaries: DataFrame,
    column_map: Mapping[str, tuple[str, str]],
    given: str,
    wanted: str,
) -> DataFrame:
    """Map values from dictionary column ``given`` to ``wanted``, renaming per ``column_map``."""
    entry_bytes = row_bytes(dictionaries.select(given, wanted))
    selected_entries = dictionaries.filter(F.col("column_name").isin(list(column_map)))
    sizes = dict(
        selected_entries.groupBy("column_name").agg(F.sum(entry_bytes)).collect()
    )

    # Large dictionaries require a shuffle, so join them while the other columns are encoded.
    join_order = sorted(
        column_map, key=lambda name: sizes.get(name, 0), reverse=wanted == "entry_text"
    )
    result = df
    has_counts = "n_rows" in dictionaries.columns
    for name in join_order:
        input_column, output_column = column_map[name]
        entries = dictionaries.filter(F.col("column_name") == name)
        result = lookup(
            result,
            entries.select(given, F.col(wanted).alias(output_column)),
            {input_column: given},
            dimension_bytes=sizes.get(name, 0),
            fact_keys=(
                _key_counts(entries, given) if has_counts else df.select(input_column)
            ),
            counted_in="n_rows" if has_counts else None,
        ).drop(input_column)
    renames = dict(column_map.values())
    return result.select(*(renames.get(name, name) for name in df.columns))


def encode(df: DataFrame, dictionaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with its dictionary codes, adding the suffix ``_no`` to its name.

    ``dictionaries`` is scanned several times, so it should be materialized.
    """
    column_map = {name: (name, name + CODE_SUFFIX) for name in columns}
    return _map_through_dictionaries(
        df, dictionaries, column_map, given="entry_text", wanted="entry_no"
    )


def decode(
    encoded: DataFrame, dictionaries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Reverse ``encode`` for ``columns``, specified by their original names."""
    column_map = {name: (name + CODE_SUFFIX, name) for name in columns}
    return _map_through_dictionaries(
        encoded, dictionaries, column_map, given="entry_no", wanted="entry_text"
    )


def encoded_sizes(
    df: DataFrame, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's ``storage`` type and logical bytes as raw text and after encoding.

    ``entries`` holds the distinct values of ``columns``, which are stored as codes plus a
    dictionary. Dates and timestamps are converted from text to numbers. Other columns are
    unchanged.
    """
    dictionary_sizes = entries.groupBy("column_name").agg(
        F.count("*").alias("n_entries"),
        F.sum(text_bytes("entry_text")).alias("entry_bytes"),
    )
    n_rows = F.col("n_rows")
    data_type = F.col("data_type")
    is_encoded = F.col("column_name").isin(list(columns))
    encoded_bytes = n_rows * dictionary_index_bytes(
        zero_if_null("n_entries")
    ) + zero_if_null("entry_bytes")
    text_length = F.when(data_type == "date", _DATE_TEXT_BYTES).when(
        data_type == "timestamp", _TIME_TEXT_BYTES
    )
    raw_bytes = n_rows * OFFSET_BYTES + F.col("n_filled") * text_length
    storage = F.when(is_encoded, "dictionary").when(data_type == "string", "text")
    return (
        column_sizes(df)
        .join(dictionary_sizes, "column_name", "left")
        .select(
            "column_name",
            storage.otherwise(data_type).alias("storage"),
            F.coalesce(raw_bytes, "n_bytes").alias("bytes_before"),
            F.when(is_encoded, encoded_bytes)
            .otherwise(F.col("n_bytes"))
            .alias("bytes_after"),
        )
    )
