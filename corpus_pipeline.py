"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last preserve the
document schema, so a stage can be skipped or run on its own.
"""

from pyspark.sql import DataFrame, SparkSession

from chartloom.llm.jobs import read_documents
from chartloom.llm.mixing import mix_sources, tempered_weights
from chartloom.llm.near_dedup import drop_near_duplicates
from chartloom.llm.packing import pack_documents
from chartloom.llm.quality import drop_low_quality
from chartloom.llm.substring_dedup import drop_repeated_passages
from chartloom.workspace import LARGE_WRITE_OPTIONS, IterationCheckpoint, scratch_scope

MIXING_TEMPERATURE = 2.0
SEQUENCE_LENGTH = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with no text.

    Very long texts are evaluated in full. Duplicate rows get the same result, and null ids get no
    special handling. All columns pass through unchanged, regardless of their names or null values.
    Empty input produces empty output.
    """
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (5-word shingles, similarity threshold 0.8), keeping the smallest id.

    Very long texts are compared in full. Of duplicate rows, or rows tied for the smallest id, only
    one is kept. Documents with no id or no words are always kept. All columns pass through
    unchanged, regardless of their names or null values. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen earlier in the corpus, and update ``n_chars``.

    A document is dropped if this removes all its words. Documents with no repeated passages, no id
    or no text are unchanged. Very long texts are searched in full. Duplicate rows count as one
    document and get the same edits. All other columns pass through unchanged, regardless of their
    names or null values. Empty input produces empty output.
    """
    return drop_repeated_passages(docs, length_column="n_chars")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its character count.

    Copies share their ``doc_id``. Documents with a null source form a separate source, and a null
    ``n_chars`` counts as 0. Rows are sampled independently, including duplicates and null ids.
    Null, empty and very long texts are copied unchanged, as are all columns regardless of name.
    Empty input produces empty output.
    """
    return mix_sources(
        docs, tempered_weights(MIXING_TEMPERATURE), size="n_chars", annotate=False
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document copy's tokens into sequences, returning chunks with position and ids.

    A null or empty text yields only the separator, and a very long one spans many sequences.
    Duplicate rows and rows with a null id are each packed. Other columns are ignored regardless of
    name. Empty input produces empty output.
    """
    return pack_documents(docs, SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces empty output.

    Documents are checkpointed to shared scratch storage between stages, so losing an executor does
    not recompute earlier stages. Each checkpoint is deleted once the next is complete.
    """
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    checkpoint = IterationCheckpoint(**LARGE_WRITE_OPTIONS)
    for name, stage in preprocessing_stages:
        with scratch_scope(spark, name):
            docs = checkpoint.replace(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
