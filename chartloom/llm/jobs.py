"""Jobs that run the corpus operators on a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``pages.parquet`` (``page_id``, ``url``, ``html``) and ``conversations.parquet``
(``conv_id``, ``turn``, ``role``, ``text``).
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.chat_examples import build_training_examples
from chartloom.llm.chat_windows import WindowBudget, format_chats, explode_windows
from chartloom.llm.collocations import PhraseRule, get_top_phrases, score_phrases
from chartloom.llm.conversation_repair import (
    repair_conversations,
    aggregate_repair_stats,
    explode_repaired_turns,
)
from chartloom.llm.fingerprints import fingerprint
from chartloom.llm.licenses import scan_licenses
from chartloom.llm.mixing import mix_sources, tempered_weights
from chartloom.llm.near_dedup import find_near_duplicate_groups
from chartloom.llm.packing import pack_documents
from chartloom.llm.quality import evaluate_quality
from chartloom.llm.rows import encode_utf8
from chartloom.llm.sharding import assign_shards
from chartloom.llm.similarity import SimilarityConfig
from chartloom.llm.substring_dedup import PassageRule, remove_repeated_passages
from chartloom.llm.url_filter import UrlRule, apply_url_rules, create_rules_df
from chartloom.llm.warc import archive_index, write_archives
from chartloom.sources.store import JobOutputs
from chartloom.workspace import new_scratch_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# A document's size in a shard includes its id as well as its text.
_ID_BYTES = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages from a data directory."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversation turns from a data directory."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, and return the record index."""
    path = (
        f"{output_dir}/archives" if output_dir else new_scratch_path(spark, "archives")
    )
    write_archives(read_pages(spark, data_dir), path)
    records = archive_index(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using a Parquet rules table, or ``URL_RULES`` by default."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rules_df(spark, URL_RULES)
    )
    return apply_url_rules(
        read_pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack document tokens into sequences, and return each piece with its token id checksum."""
    pieces = pack_documents(
        _texts(spark, data_dir), sequence_length, tokenizer_path=tokenizer_path
    )
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Rebalance sources by character count with temperature sampling, and randomize the order."""
    docs = read_documents(spark, data_dir)
    weights = tempered_weights(temperature)
    return mix_sources(docs, weights, size="n_chars", epochs=epochs, seed=seed)


def deduplicated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages seen earlier in the corpus, and return each text with the removed spans."""
    return remove_repeated_passages(_texts(spark, data_dir), PassageRule(min_words))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes quality filtering."""
    return evaluate_quality(_texts(spark, data_dir)).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document quotes or names, with any changes to their wording."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Assign each document to a near-duplicate group, in which the smallest id is kept."""
    return find_near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words, min_percent)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short fingerprint for each document, for fuzzy matching of edited versions."""
    return _texts(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for loaders to verify.

    The sharding strategy (``law``) is ``rows``: shard row counts differ by at most one. A
    document's shard therefore depends on the other documents, so ``grown_shard``, its assignment
    after adding one more shard, is not guaranteed and is left null.
    """
    # Compute sizes and checksums first, so that only three numbers per row are shuffled.
    entries = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return assign_shards(entries, n_shards).select(
        *entries.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    max_words: int = 5,
    min_count: int = 100,
    n_best: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by association score."""
    scored = score_phrases(
        read_documents(spark, data_dir), PhraseRule(max_words, min_count)
    )
    return get_top_phrases(scored, n_best)


def repaired_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the repaired conversation turns, and write the repair details and fault counts."""
    outputs = JobOutputs(spark, output_dir)
    repairs = repair_conversations(read_conversations(spark, data_dir))
    published = outputs.publish("conversation_repairs", repairs)
    outputs.publish("conversation_faults", aggregate_repair_stats(published))
    return explode_repaired_turns(published)


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format the conversations as training windows, each with its token ids and loss mask."""
    turns = read_conversations(spark, data_dir)
    budget = WindowBudget(max_tokens)
    return explode_windows(format_chats(turns, budget, tokenizer_path=tokenizer_path))


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert the conversations to input ids and labels, at most ``max_tokens`` per example."""
    windows = chat_windows(spark, data_dir, max_tokens, tokenizer_path)
    return build_training_examples(windows, WindowBudget(max_tokens))


JOBS = (
    archived_pages,
    url_verdicts,
    packed_pieces,
    mixed_documents,
    deduplicated_passages,
    quality_verdicts,
    license_findings,
    near_duplicates,
    document_fingerprints,
    shard_manifest,
    phrase_collocations,
    repaired_conversations,
    chat_windows,
    chat_examples,
)


def expected_sql(name: str) -> str:
    """Load a job's independent DuckDB reference query, which reads views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
