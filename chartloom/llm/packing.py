"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition and keeps a running token count. Prefix sums over the
partition totals then give each document its global offset, and the second pass splits at sequence
boundaries. This requires no sort or shuffle of the documents, and only the last sequence is short.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartloom.functions.columns import column, literal_array
from chartloom.llm.arrays import lengths_to_offsets, iter_chunk_slices
from chartloom.llm.tokens import TOKEN_BYTES, default_tokenizer_path, make_text_encoder
from chartloom.workspace import LARGE_WRITE_OPTIONS, materialize

# Each distinct word is looked up once per chunk, so larger chunks save more lookups.
_CHUNK_BYTES = 4 * 1024**2


def _tokenize_documents(
    texts: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return each document's token ``ids``, ``partition`` and in-partition offset (``before``)."""
    encode = make_text_encoder(texts.sparkSession, tokenizer_path)
    end_token = pa.scalar(end_id.to_bytes(TOKEN_BYTES, "little"), pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    token_fields = StructType.fromDDL(
        "ids binary, doc_tokens long, partition int, before long"
    )
    schema = StructType([texts.schema["id"], *token_fields])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        n_tokens = 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                ids = pc.binary_join_element_wise(
                    encode(batch["text"][chunk]), end_token, separator
                )
                lengths = pc.binary_length(ids).to_numpy() // TOKEN_BYTES
                offsets = n_tokens + lengths_to_offsets(lengths)
                n_tokens = offsets[-1]
                metadata = [lengths, pa.repeat(partition_id, len(ids)), offsets[:-1]]
                columns = [batch["id"][chunk], ids.cast(pa.binary()), *metadata]
                yield pa.record_batch(columns, names=schema.names)

    return texts.mapInArrow(tokenize, schema)


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split tokenized documents, in input order, into segments that fill fixed-length sequences.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Long
    documents span as many sequences as needed. Rows with null or duplicate ids are packed too.
    Other columns are dropped, and empty input returns an empty DataFrame.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file. Defaults to ``default_tokenizer_path()``.

    Returns:
        One row per segment: ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``doc_tokens``, the document's token count; ``sequence_id``; ``offset``, its token offset
        in the sequence; and ``token_ids``, encoded as little-endian unsigned 32-bit integers.
    """
    if sequence_length < 1:
        raise ValueError("The sequence length must be positive.")
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    tokenized = _tokenize_documents(
        texts, tokenizer_path or default_tokenizer_path(), end_id
    )
    # Materialize so that the totals and the splits come from the same evaluation of each partition.
    tokenized = materialize(tokenized, "tokens", **LARGE_WRITE_OPTIONS)

    totals = dict(tokenized.groupBy("partition").sum("doc_tokens").collect())
    partition_offsets = lengths_to_offsets(
        [totals.get(i, 0) for i in range(max(totals, default=0))]
    )
    position = F.get(
        literal_array(partition_offsets.tolist(), "long"), "partition"
    ) + F.col("before")

    first = F.col("position")
    last = F.col("position") + F.col("doc_tokens") - 1
    size = F.lit(sequence_length)
    sequence_ids = F.sequence(
        F.call_function("div", first, size), F.call_function("div", last, size)
    )
    sequence_start = F.col("sequence_id") * size
    segment_start = F.greatest(first, sequence_start)
    start = segment_start - first
    length = F.least(last + 1, sequence_start + size) - segment_start
    return (
        tokenized.withColumn("position", position)
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            F.col("id").alias("doc_id"),
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            F.substring("ids", start * TOKEN_BYTES + 1, length * TOKEN_BYTES).alias(
                "token_ids"
            ),
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per training sequence.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.

    Returns:
        ``sequence_id``; ``n_tokens``, excluding padding; ``token_ids``; and ``boundaries``, the
        ``offset``, ``length``, ``doc_id`` and ``start`` of each segment, for attention masks.
    """
    boundary = F.struct("offset", "length", "doc_id", "start")
    # A sequence has at most one segment per token, and map-side aggregation would save nothing.
    sequences = (
        segments.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
                "parts"
            ),
            F.sort_array(F.collect_list(boundary)).alias("boundaries"),
        )
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    n_padding = F.when(is_power_of_two, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    full_padding = F.lit(pad_id.to_bytes(TOKEN_BYTES, "little") * sequence_length)
    tokens = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded = F.concat(tokens, F.substring(full_padding, 1, n_padding * TOKEN_BYTES))
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("token_ids"), "boundaries"
    )
