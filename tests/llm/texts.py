"""Synthetic text and reference implementations of the operators for the corpus tests."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nleading and trailing\n\n",
    "no\u00a0break \u2003 wide\u3000space \x1c \x85 \x00",
    "Éa éa 漢字 🙂🙂 e\u0301",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "x" * 70_000,
    "the " * 300,
]

# Short texts with frequent repeats and every kind of word boundary.
edge_case_text_lists = st.lists(
    st.none()
    | st.lists(
        st.sampled_from(
            [*"aAb .,'\n\t\ré1\u00a0\u2003漢", " a", " b", "'s", "longer-than-8"]
        ),
        max_size=40,
    ).map("".join),
    max_size=6,
)


def make_unique_text(seed: Hashable, n_words: int) -> str:
    """Generate reproducible random words that are unlikely to occur for any other seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=7)) for _ in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: Hashable) -> str:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for pos in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[pos] = make_unique_text((seed, pos), 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def make_skewed_rows(
    hot_id: int | None, n_per_group: int = 2000
) -> list[tuple[int | None, str]]:
    """Generate (id, text) rows skewed toward ``hot_id``.

    A third are exact duplicates with ``hot_id``, a third have that ID but distinct texts, and a
    third have distinct IDs and texts.
    """
    row_triples = (
        [(hot_id, "equal"), (hot_id, f"varied {n}"), (n, f"unique {n}")]
        for n in range(n_per_group)
    )
    return [row for rows in row_triples for row in rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and others prone to name conflicts, each holding its own name."""
    conflicting_names = [*names, "row", "id", "count", "_salt", "a.b", "with `tick`"]
    return df.select("*", *(F.lit(name).alias(name) for name in conflicting_names))


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except ``replaced``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    conflicting_names = {
        name for name, value in input_df.first().asDict().items() if value == name
    }
    for row in result.collect():
        assert {
            name for name in conflicting_names if row.asDict().get(name) != name
        } == set(replaced)


def stored(df: DataFrame, data_dir: Path, table_name: str) -> str:
    """Write ``df`` as a Parquet table in ``data_dir`` and return the directory path."""
    df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_groups(texts: Mapping, n_words: int, min_percent: int = 80) -> dict:
    """Map each key to the smallest key in its connected component of Jaccard-similar texts."""
    shingles_by_key = {key: shingles(text, n_words) for key, text in texts.items()}
    groups = {key: {key} for key in texts}
    for (left_key, left), (right_key, right) in combinations(
        shingles_by_key.items(), 2
    ):
        is_candidate = left and right_key not in groups[left_key]
        if is_candidate and 100 * len(left & right) >= min_percent * len(left | right):
            merged = groups[left_key] | groups[right_key]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}
