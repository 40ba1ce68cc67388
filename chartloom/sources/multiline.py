"""Reassemble CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task. Here files stay splittable: a line
with an odd number of quotes opens or closes a multiline record, so pairing them gives its bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.fields import has_odd_quotes
from chartloom.operators.lookup import lookup
from chartloom.operators.numbering import with_position
from chartloom.workspace import materialize

# Spans are joined by block of lines to limit the number of range checks per line.
_BLOCK_BITS = 6


def _spans_by_block(lines_df: DataFrame) -> DataFrame:
    boundaries_df = lines_df.filter(has_odd_quotes("line_text")).select(
        "file_id", "line_no"
    )
    spans_df = (
        with_position(boundaries_df, ["line_no"], "position", within=["file_id"])
        .groupBy("file_id", F.floor(F.col("position") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )
    block_ids = F.sequence(
        F.shiftright("first", _BLOCK_BITS), F.shiftright("last", _BLOCK_BITS)
    )
    return (
        spans_df.withColumn("block", F.explode(block_ids))
        .groupBy("file_id", "block")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )


def join_continued_lines(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each record into one row, keeping the first line number.

    Lines are joined with line feeds. Quoting must be well-formed: a stray quote
    in an unquoted field would be treated as the start of a multiline record.
    """
    block_lines_df = lines_df.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))
    enclosing_spans = F.filter(
        "spans", lambda span: F.col("line_no").between(span["first"], span["last"])
    )
    spans_df = materialize(_spans_by_block(lines_df), "record-spans")
    start_line = F.get(enclosing_spans, 0)["first"]
    tagged_df = lookup(block_lines_df, spans_df, ["file_id", "block"]).withColumn(
        "start", start_line
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    merged_df = (
        tagged_df.filter(F.col("start").isNotNull())
        .groupBy("file_id", "start")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .withColumnRenamed("start", "line_no")
    )
    return (
        tagged_df.filter(F.col("start").isNull())
        .select(*lines_df.columns)
        .unionByName(merged_df)
    )
