"""Near-duplicate detection using SuperMinHash LSH, exact verification and union-find.

Two documents are linked if their word shingle sets are similar enough, and each connected
component forms a group. See ``similarity`` for how the cost stays linear for groups of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.rows import (
    DOCUMENT_KEY,
    wrap_keyed_documents,
    select_keyed_texts,
    unwrap_rows,
)
from chartloom.llm.similarity import (
    SKETCH_TYPE,
    SimilarityConfig,
    group_similar,
    make_sketcher,
)
from chartloom.operators.joins import repeated_keys
from chartloom.operators.lookup import lookup
from chartloom.operators.narrowing import split_by_keys


def _group_documents(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    texts_df = select_keyed_texts(docs, id_column, text_column)
    comparable_df = texts_df.withColumn(
        "text", F.when(F.col("id").isNotNull(), F.col("text"))
    )
    sketch_udf = F.arrow_udf(make_sketcher(config), SKETCH_TYPE)
    return group_similar(
        comparable_df.withColumn("sketch", sketch_udf("text")), DOCUMENT_KEY, config
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Texts are compared without truncation, with ASCII letters lowercased. A text shorter than the
    shingle size produces one shingle. A document with no words, a null text or a null id has no
    shingles and forms a singleton group. Rows with duplicate ids are each compared by their own
    text. Other columns are dropped, and empty input produces empty output.

    Returns:
        One row per document, with ``doc_id``; ``n_shingles``, its number of distinct shingles;
        ``component_id``, the smallest id in its group; and ``kept``, whether it has that id.
    """
    return _group_documents(docs, config, id_column, text_column).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept. Ties, such as duplicate rows, are broken
    deterministically. Documents with no words, a null text or a null id are always kept.
    """
    groups_df = _group_documents(docs, config, id_column, text_column).filter(
        F.col("n_shingles") > 0
    )
    is_leader = F.struct(*DOCUMENT_KEY) == F.col("leader")
    keyed_df = wrap_keyed_documents(docs, id_column, text_column)
    duplicate_keys = groups_df.filter(~is_leader).select(*DOCUMENT_KEY)
    tied_keys = repeated_keys(groups_df.filter(is_leader), DOCUMENT_KEY).select(
        *DOCUMENT_KEY
    )
    if tied_keys.isEmpty():
        candidates_df, unmatched_df = split_by_keys(keyed_df, duplicate_keys)
        return unwrap_rows(
            unmatched_df.unionByName(
                candidates_df.join(duplicate_keys, DOCUMENT_KEY, "left_anti")
            )
        )
    tied_groups = lookup(keyed_df, tied_keys, DOCUMENT_KEY, "left_semi").groupBy(
        *DOCUMENT_KEY
    )
    resolved_ties_df = tied_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    untied_df = lookup(
        keyed_df, duplicate_keys.union(tied_keys).distinct(), DOCUMENT_KEY, "left_anti"
    )
    return unwrap_rows(untied_df.unionByName(resolved_ties_df))
