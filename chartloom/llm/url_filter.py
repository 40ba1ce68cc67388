"""URL allowlists and blocklists, matched by hashed host suffixes and path prefixes.

Each URL is expanded into the lookup expressions that a matching rule could have. These are
equi-joined to the rules on the first four bytes of their SHA-256, and matches are verified on the
full digest. There is no cross join, so the rule list can be as large as the crawl.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import column, literal_array, present
from chartloom.llm.rows import unwrap_rows, wrap_rows
from chartloom.operators.lookup import lookup, salted_lookup

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8
_ADDRESS_COLUMNS = ["host", "path"]


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, on paths that start with ``path``."""

    verdict: Verdict
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of rules."""
    records = (rule._asdict() for rule in rules)
    rules_array = literal_array(
        records, "struct<verdict: string, host: string, path: string>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(rules_array))


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _split_host_labels(host_column: str) -> Column:
    return F.split(host_column, r"\.")


def _with_hashes(df: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add the SHA-256 ``digest`` of host and path, and its first four bytes as ``hash_prefix``."""
    prefix = F.conv(F.substring("digest", 1, _PREFIX_DIGITS), 16, 10).cast("long")
    digest = F.sha2(F.concat(host, path), 256)
    return df.withColumn("digest", digest).withColumn("hash_prefix", prefix)


def _validate_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.filter(present("verdict") & (F.col("host") != "")).select(
        "verdict",
        _lowercase_host(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & ~F.col("host").contains("/")
        & F.substring("path", 1, 1).isin("", "/")
    )
    if invalid := normalized.filter(~is_valid).first():
        raise ValueError(
            f"A rule must allow or block a host and a path from '/' on: {invalid}"
        )
    return normalized.distinct()


def _build_lookup_expressions(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per host suffix and path prefix whose lengths match those of some rule."""
    # Safe to collect: the shapes are bounded by the longest host and path, not by the rule count.
    shapes = rules.groupBy(F.size(_split_host_labels("host")).alias("n_labels")).agg(
        F.collect_set(F.length("path")).alias("path_lengths")
    )
    shapes = literal_array(
        (row.asDict() for row in shapes.collect()),
        "struct<n_labels: int, path_lengths: array<int>>",
    )
    applicable_shapes = F.filter(
        shapes, lambda shape: shape.n_labels <= F.size("labels")
    )
    applicable_lengths = F.filter(
        "path_lengths", lambda length: length <= F.length("path")
    )
    expanded = (
        addresses.select(*_ADDRESS_COLUMNS, _split_host_labels("host").alias("labels"))
        .select("*", F.inline(applicable_shapes))
        .select("*", F.explode(applicable_lengths).alias("path_length"))
    )
    suffix = F.array_join(F.slice("labels", -F.col("n_labels"), F.col("n_labels")), ".")
    hashed = _with_hashes(expanded, suffix, F.left("path", "path_length"))
    return hashed.select(*_ADDRESS_COLUMNS, "hash_prefix", "digest")


def _find_best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule as ``winner`` for each distinct address with a match."""
    rule = F.concat("host", "path")
    # Structs compare field by field, and "block" sorts after "allow".
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    hashed_rules = _with_hashes(rules, F.col("host"), F.col("path")).select(
        "hash_prefix",
        F.col("digest").alias("rule_digest"),
        precedence.alias("precedence"),
    )
    candidates = lookup(
        _build_lookup_expressions(addresses, rules),
        hashed_rules,
        ["hash_prefix"],
        "inner",
    )
    matches = candidates.filter(F.col("digest") == F.col("rule_digest"))
    return matches.groupBy(*_ADDRESS_COLUMNS).agg(F.max("precedence").alias("winner"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: Verdict = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, is ASCII-lowercased, and
    includes any port. The path follows it up to ``?`` or ``#``. Both are empty for a null URL or
    one without ``://``. The longest matching rule takes precedence; ties go to the longer host,
    then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Every
    input row is returned exactly once, including duplicates, and empty input produces empty output.

    Args:
        rules: A table of ``verdict``, ``host`` and ``path``. A null path matches every path. Rules
            without a host or a verdict are ignored, and malformed ones raise ``ValueError``.
    """
    url = F.coalesce(column(url_column), F.lit(""))
    parsed = wrap_rows(
        pages,
        host=_lowercase_host(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    best_matches = _find_best_matching_rules(
        parsed.select(*_ADDRESS_COLUMNS), _validate_rules(rules)
    )
    verdicts = best_matches.select(*_ADDRESS_COLUMNS, "winner.rule", "winner.verdict")
    with_verdict = salted_lookup(parsed, verdicts, _ADDRESS_COLUMNS)
    return unwrap_rows(
        with_verdict,
        *_ADDRESS_COLUMNS,
        "rule",
        verdict=F.coalesce("verdict", F.lit(default)),
    )
