"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.functions.columns import ColumnOrName, column

# Composite key that distinguishes documents even when different texts share an id.
DOCUMENT_KEY = ["id", "variant"]


def wrap_rows(df: DataFrame, **values: ColumnOrName) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``values`` as top-level columns."""
    aliased = [column(value).alias(name) for name, value in values.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unwrap_rows(df: DataFrame, *names: str, **values: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the given columns, replacing any with the same name."""
    results = {name: F.col(name) for name in names} | values
    new_columns = {name.lower(): value.alias(name) for name, value in results.items()}
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *new_columns.values())


def wrap_keyed_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Wrap the documents with ``wrap_rows`` and add the ``DOCUMENT_KEY`` columns."""
    return wrap_rows(docs, id=id_column, variant=F.xxhash64(column(text_column)))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the ``text`` of each document."""
    keyed = wrap_keyed_documents(docs, id_column, text_column)
    return keyed.select(*DOCUMENT_KEY, F.col("row")[text_column].alias("text"))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))
