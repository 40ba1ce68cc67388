"""Process conversations in turn order, split into parts of bounded size.

Nearly every conversation fits in a single part. One that exceeds ``part_bytes`` is split in turn
order into parts that separate tasks can process. The split points depend only on the conversation
itself.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.functions.columns import column
from chartloom.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from chartloom.operators.lookup import lookup
from chartloom.operators.numbering import with_running_sums
from chartloom.workspace import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

PART_BYTES = 4 * 1024**2
# The columns that identify a row's part, and the sort keys within a part.
PART_COLUMNS = ["conv_id", "part", "n_parts"]
TURN_ORDER = ["turn", "role", "text"]

# Estimated memory used by a turn in a task, excluding its text.
_TURN_OVERHEAD_BYTES = 256


class TurnColumns(NamedTuple):
    """Column names for a table with one row per turn."""

    conv_id: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


def _text(name: str) -> Column:
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def _assign_parts(rows: DataFrame, turn_bytes: Column, part_bytes: int) -> DataFrame:
    # Identical rows are interchangeable, so the input partition id is a safe sort tiebreaker.
    helper_cols = {
        "key": F.struct("conv_id"),
        "origin": F.spark_partition_id(),
        "one": F.lit(1),
    }
    running_totals = with_running_sums(
        rows.withColumns({**helper_cols, "weight": turn_bytes}),
        ["key"],
        [*TURN_ORDER, "origin"],
        {"weight_so_far": "weight", "n_so_far": "one"},
    )
    return running_totals.select(
        "conv_id",
        *TURN_ORDER,
        F.floor((F.col("weight_so_far") - 1) / part_bytes).alias("part"),
        F.ceil(F.col("total_weight") / part_bytes).alias("n_parts"),
        (F.col("n_so_far") - 1).alias("position"),
    )


def split_into_parts(
    turns: DataFrame, columns: TurnColumns, part_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of single-part conversations and of multi-part ones (``None`` if absent).

    Rows have the ``PART_COLUMNS`` and ``TURN_ORDER`` columns, with a null role or text replaced by
    an empty string. Multi-part rows also have their 0-based ``position`` in the conversation.
    """
    rows = turns.select(
        column(columns.conv_id).alias("conv_id"),
        column(columns.turn).cast("long").alias("turn"),
        _text(columns.role).alias("role"),
        _text(columns.text).alias("text"),
    )
    turn_bytes = F.least(
        F.octet_length("text").cast("long") + _TURN_OVERHEAD_BYTES, F.lit(part_bytes)
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(turn_bytes).alias("total_weight"))
    oversized = materialize(
        sizes.where(F.col("total_weight") > part_bytes), "long-conversations"
    )
    single_part_rows = rows.withColumns(
        {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    )
    if oversized.isEmpty():
        return single_part_rows, None
    multi_part_rows = lookup(rows, oversized, ["conv_id"], "inner", null_safe=True)
    single_part_rows = lookup(
        single_part_rows, oversized, ["conv_id"], "left_anti", null_safe=True
    )
    return single_part_rows, _assign_parts(multi_part_rows, turn_bytes, part_bytes)


def map_parts(
    rows: DataFrame,
    func: Callable[[list[dict]], dict],
    result_schema: str,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Apply ``func`` to each part's sorted rows, producing one row per part.

    The output has ``PART_COLUMNS`` and the columns of ``result_schema``. The rows are shuffled
    once. ``preprocess`` can add columns to each batch before ``func`` runs.
    """
    schema = StructType(
        [*rows.select(*PART_COLUMNS).schema, *StructType.fromDDL(result_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
            for row in preprocess(batch[chunk]).to_pylist()
        )
        buffer, buffered_size = [], 0
        for key, group in groupby(sorted_rows, itemgetter(*PART_COLUMNS)):
            part_rows = list(group)
            buffer.append(dict(zip(PART_COLUMNS, key)) | func(part_rows))
            buffered_size += sum(
                len(row["text"]) + _TURN_OVERHEAD_BYTES for row in part_rows
            )
            if buffered_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    partitioned = rows.repartition("conv_id", "part").sortWithinPartitions(
        *PART_COLUMNS, *TURN_ORDER
    )
    return partitioned.mapInArrow(process_partition, schema)
