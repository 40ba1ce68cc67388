"""Collocation extraction: find phrases whose words co-occur far more often than by chance.

N-grams are counted by marginalising the highest-order counts. Each word starts one window of the
maximum phrase length, padded with nulls, and only those windows are counted. Since every
occurrence of a shorter phrase is the prefix of exactly one window, ``ROLLUP`` derives the counts of
all shorter phrases, the unigrams and the total by summing over successively shorter prefixes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.functions.columns import column, present
from chartloom.llm.phrase_sieve import count_fragments
from chartloom.operators.aggregates import top_k_per_group
from chartloom.operators.lookup import salted_lookup
from chartloom.workspace import Store, materialize, scratch_tables

# The ISO 639 code for an undetermined language.
UNDETERMINED_LANGUAGE = "und"

_SCORE_SCALE = 1000
# Top phrases are selected per bucket first, so that no single task ranks a whole language.
_RANKING_BUCKETS = 1024


@dataclass(frozen=True)
class PhraseRule:
    """Thresholds for selecting candidate phrases.

    Attributes:
        max_words: Maximum phrase length in words.
        min_count: Minimum number of occurrences within a language.
        absorbing_percent: A phrase is dropped if a longer candidate containing it accounts for at
            least this percentage of its occurrences. At 100, only fully subsumed phrases are.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A phrase needs at least two words and one occurrence.")


def count_longest_windows(fragments: DataFrame, word_cols: list[str]) -> DataFrame:
    """Return the count ``n`` of each maximum-length window per ``lang``, one column per word."""
    words = fragments.select(
        "*", F.posexplode(F.split("fragment", "[ \t]+")).alias("at", "word")
    )
    window_spec = Window.partitionBy("fragment", "lang", "n_starts").orderBy("at")
    leads = {
        name: F.lead("word", offset).over(window_spec)
        for offset, name in enumerate(word_cols)
    }
    ngrams = words.withColumns(leads).filter(F.col("at") < F.col("n_starts"))
    return ngrams.groupBy("lang", *word_cols).agg(F.sum("n").alias("n"))


def phrase_counts(
    docs: DataFrame,
    rule: PhraseRule = PhraseRule(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return the exact count ``n`` of every frequent word and ``phrase`` per ``lang``.

    ``n_words`` is the phrase length. The empty phrase holds the language's total word count.
    """
    lang = F.coalesce(column(lang_column).cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    texts = docs.select(lang.alias("lang"), column(text_column).alias("text"))
    word_cols = [f"word_{i}" for i in range(1, rule.max_words + 1)]
    ngrams = count_longest_windows(
        count_fragments(texts, rule.min_count, rule.max_words), word_cols
    )
    # The highest-order counts are final here, so a rare n-gram only contributes to its prefixes.
    is_frequent = F.col("n") >= rule.min_count
    ngrams = ngrams.withColumn(word_cols[-1], F.when(is_frequent, F.col(word_cols[-1])))
    n_words = rule.max_words - sum(map(F.grouping, word_cols), F.lit(0))
    prefixes = ngrams.rollup("lang", *word_cols).agg(
        F.sum("n").alias("n"), n_words.alias("n_words")
    )
    # Drop prefixes that end in padding or in the empty placeholder for a rare word. This filter is
    # separate from the count filter so that Spark pushes it down below the shuffle.
    is_total = F.col("n_words") == 0
    is_phrase = is_total | (F.get(F.array(*word_cols), F.col("n_words") - 1) != "")
    filtered = prefixes.filter(present("lang") & is_phrase).filter(
        is_total | is_frequent
    )
    return filtered.select(
        "lang", F.concat_ws(" ", *word_cols).alias("phrase"), "n_words", "n"
    )


def _leading_words(n_words: Column) -> Column:
    """Return the first ``n_words`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function("substring_index", "phrase", F.lit(" "), n_words)


def _filter_subsumed_phrases(counts: DataFrame, rule: PhraseRule) -> DataFrame:
    """Return the candidates that are not subsumed by a longer one, with their count ``a``.

    Only phrases one word longer need to be checked, since each is at least as frequent as any
    longer phrase that contains it.
    """
    max_part_words = F.col("n_words") - 1
    subphrase = F.explode(
        F.array(_leading_words(max_part_words), _leading_words(-max_part_words))
    )
    extension_counts = (
        counts.filter(F.col("n_words") > 2)
        .select("lang", subphrase.alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("n_longer"))
    )
    candidates = counts.filter(F.col("n_words") > 1).join(
        extension_counts, ["lang", "phrase"], "left"
    )
    is_subsumed = 100 * F.col("n_longer") >= rule.absorbing_percent * F.col("n")
    filtered = candidates.filter(~F.coalesce(is_subsumed, F.lit(False)))
    return filtered.select("lang", "phrase", "n_words", F.col("n").alias("a"))


def _build_phrase_splits(
    candidates: DataFrame, counts: DataFrame, store: Store
) -> DataFrame:
    """Return each split of a candidate after ``k`` words, with counts ``l``, ``r`` and ``n``."""
    max_part_words = F.col("n_words") - 1
    sizes = candidates.withColumn(
        "size", F.explode(F.sequence(-max_part_words, max_part_words))
    )
    parts = store(
        sizes.withColumn("part", _leading_words(F.col("size"))), "phrase-parts"
    )
    part_counts = salted_lookup(
        parts, counts.drop("n_words"), {"lang": "lang", "part": "phrase"}
    )
    by_size = F.map_from_entries(F.collect_list(F.struct("size", "n"))).alias("by_size")
    aggregated = part_counts.groupBy(*candidates.columns).agg(by_size)
    k, count_by_size = F.col("k"), F.col("by_size")
    return aggregated.withColumn(
        "k", F.explode(F.sequence(F.lit(1), max_part_words))
    ).withColumns(
        {
            "l": count_by_size[k],
            "r": count_by_size[k - F.col("n_words")],
            "n": count_by_size[0],
        }
    )


def _association_score() -> Column:
    a, n, left, right = (
        F.col(name).cast("decimal(38,0)") for name in ("a", "n", "l", "r")
    )
    return F.call_function("div", _SCORE_SCALE * a * n, left * right)


def score_phrases(
    docs: DataFrame,
    rule: PhraseRule = PhraseRule(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Compute an association score for every frequent phrase in each language.

    Texts are lowercased (A to Z only), then split into segments at ``SEGMENT_DELIMITERS`` and into
    words at spaces and tabs. Every occurrence within a segment counts, including overlapping ones,
    those in duplicate rows and those at the end of a very long text. A null or empty text has no
    words, and a null language becomes ``UNDETERMINED_LANGUAGE``. Other columns are ignored, and
    empty input produces an empty result.

    Returns:
        ``lang``; ``phrase``, the words joined by spaces; ``a``, the phrase count; ``n``, the
        language's total word count; and the lowest-scoring split, with ties going to the first.
        The split has ``l`` and ``r``, the counts of its left and right parts, and ``score``, the
        exact floor of ``1000 * a * n / (l * r)``. A score of 1000 means that the parts co-occur as
        often as expected by chance.
    """
    with scratch_tables(docs.sparkSession, "collocations") as store:
        counts = store(
            phrase_counts(docs, rule, text_column, lang_column), "phrase-counts"
        )
        splits = _build_phrase_splits(
            _filter_subsumed_phrases(counts, rule), counts, store
        ).withColumn("score", _association_score())
        min_splits = top_k_per_group(
            splits, ["lang", "phrase", "n_words", "a"], ["score", "k"]
        )
        return materialize(
            min_splits.select("lang", "phrase", "a", "l", "r", "n", "score"), "phrases"
        )


def get_top_phrases(scored: DataFrame, n_best: int) -> DataFrame:
    """Return the top ``n_best`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by UTF-8 byte order.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    bucketed = scored.withColumn(
        "lane", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_BUCKETS))
    )
    top_per_bucket = top_k_per_group(bucketed, ["lang", "lane"], order, n_best)
    ranked = top_k_per_group(
        top_per_bucket.select(*scored.columns), ["lang"], order, n_best
    )
    return ranked.select(
        "lang", F.col("rank_no").cast("long").alias("rank"), *scored.columns[1:]
    )
