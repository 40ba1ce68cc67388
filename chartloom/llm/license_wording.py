"""Locate license templates in text and report word-level differences.

Each template is split into sections that are searched for independently. Sections that appear in
sequence in both the template and the text are chained into a match. This keeps the cost linear in
the text length, even for multi-page licenses, and detects partial quotations.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from difflib import Match as Run
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

from chartloom.llm.license_templates import (
    RESTRICTION_PATTERN,
    CANONICAL_SPELLINGS,
    TERMS,
    Template,
)

WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
SECTION_WORDS = 120

_SEED_WORDS = 3


def normal(word: str) -> str:
    """Normalize a word for comparison."""
    word = word.lower().removesuffix(".0")
    return CANONICAL_SPELLINGS.get(word, word)


class Passage:
    """A tokenized span of text."""

    def __init__(self, text: str, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.tokens = list(WORD_PATTERN.finditer(text, start, end))
        self.words = [normal(token[0]) for token in self.tokens]
        self._places: dict[int, dict[tuple, list[int]]] = {}

    def places_of(self, words: Sequence[str]) -> list[int]:
        """Return the word positions at which the given n-gram starts."""
        if len(words) not in self._places:
            self._places[len(words)] = ngram_index = defaultdict(list)
            for pos, ngram in enumerate(
                zip(*(self.words[n:] for n in range(len(words))))
            ):
                ngram_index[ngram].append(pos)
        return self._places[len(words)].get(tuple(words), [])


class Match(NamedTuple):
    """A matched word range in a passage, with ``n_equal`` words identical to the template."""

    first: int
    end: int
    n_equal: int
    agreement: float
    differences: list[tuple[str, str]]


def _find_matching_runs(
    expected: Sequence[str], found: Sequence[str], a: int, b: int
) -> list[Run]:
    """Return the matching runs of two word lists, with positions offset by ``a`` and ``b``."""
    *runs, _ = SequenceMatcher(None, expected, found, False).get_matching_blocks()
    return [Run(a + run.a, b + run.b, run.size) for run in runs]


class TokenizedTemplate:
    """A template tokenized into words and split into ``sections``."""

    def __init__(self, template: Template):
        self.template = template
        self.words: list[str] = []
        self.sections: list[range] = []
        self._is_variable: list[bool] = []
        self._add(template.heading)
        self._required = self._add(template.text)
        for addition in template.additions:
            self._add(addition)

    def matches(self, passage: Passage, min_agreement: float) -> Iterator[Match]:
        """Yield matches built from sections with at least ``min_agreement`` word overlap."""
        unmatched = list(passage.words)
        # Match longest first, since a short section such as a title may occur inside a longer one.
        section_matches = [
            runs
            for section in sorted(self.sections, key=len, reverse=True)
            for runs in self._find(section, passage, unmatched, min_agreement)
        ]
        chains: list[list[Run]] = []
        for runs in sorted(section_matches, key=lambda runs: runs[0].b):
            if chains and _is_continuation(chains[-1][-1], runs[0]):
                chains[-1] += runs
            else:
                chains.append(runs)
        required = self._required
        for chain in chains:
            if any(
                run.a < required.stop and run.a + run.size > required.start
                for run in chain
            ):
                yield self._compare(chain, passage.words)

    def _add(self, text: str) -> range:
        offset = len(self.words)
        for part_index, part in enumerate(re.split("[{}]", text)):
            words = [normal(word) for word in WORD_PATTERN.findall(part)]
            self.words += words
            self._is_variable += [part_index % 2 == 1] * len(words)
        n_words = len(self.words) - offset
        n_sections = math.ceil(n_words / SECTION_WORDS)
        starts = [offset + n_words * i // n_sections for i in range(n_sections)]
        self.sections += [
            range(*bounds) for bounds in pairwise([*starts, len(self.words)])
        ]
        return range(offset, len(self.words))

    def _find(
        self,
        section: range,
        passage: Passage,
        unmatched: list[str],
        min_agreement: float,
    ) -> Iterator[list[Run]]:
        """Yield the runs of each section match and blank out their words in ``unmatched``."""
        words = self.words[section.start : section.stop]
        size = len(section)
        max_diffs = int(size * (1 - min_agreement) + 1e-9)
        # With at most ``max_diffs`` differences, a run of this length must remain intact.
        seed_len = max(
            min(_SEED_WORDS, math.ceil((size - max_diffs) / (max_diffs + 1))), 1
        )
        seeds = [
            (offset, words[offset : offset + seed_len])
            for offset in range(size - seed_len + 1)
        ]
        hits = [
            (pos - offset, pos)
            for offset, seed in seeds
            for pos in passage.places_of(seed)
        ]
        starts = sorted(start for start, _ in hits)
        seed_pos = dict(hits)
        # License terms may contain a whole inserted clause, but a license name cannot.
        margin = size if self.template.kind == TERMS else max_diffs
        for start, _ in Counter(starts).most_common():
            n_hits = bisect_right(starts, start + margin) - bisect_left(
                starts, start - margin
            )
            if not unmatched[
                seed_pos[start]
            ] or 2 * n_hits < size - max_diffs - seed_len * (max_diffs + 1):
                continue
            low = max(start - margin, 0)
            runs = _find_matching_runs(
                words, unmatched[low : start + size + margin], section.start, low
            )
            long_runs = [run for run in runs if run.size >= seed_len]
            if long_runs and sum(run.size for run in runs) >= size - max_diffs:
                for run in long_runs:
                    unmatched[run.b : run.b + run.size] = [""] * run.size
                yield long_runs

    def _compare(self, chain: list[Run], passage_words: list[str]) -> Match:
        head = chain[0]
        tail = chain[-1]
        required = self._required
        n_before = max(head.a - required.start, 0)
        n_after = max(required.stop - (tail.a + tail.size), 0)
        # Treat a few unmatched words at either end as substitutions, and longer gaps as missing.
        start = max(head.b - n_before * (n_before <= _SEED_WORDS), 0)
        end = min(
            tail.b + tail.size + n_after * (n_after <= _SEED_WORDS), len(passage_words)
        )
        sentinels = Run(head.a - n_before, start, 0), Run(
            tail.a + tail.size + n_after, end, 0
        )

        differences = []
        for run, next_run in pairwise([sentinels[0], *chain, sentinels[1]]):
            gap = range(run.a + run.size, next_run.a)
            differences += self._differences(
                gap, passage_words[run.b + run.size : next_run.b]
            )
        n_differing = sum(max(map(len, pair)) for pair in differences)
        agreement = max(1 - n_differing / len(required), 0.0)
        formatted = [
            (" ".join(expected), " ".join(found)) for expected, found in differences
        ]
        return Match(start, end, sum(run.size for run in chain), agreement, formatted)

    def _differences(
        self, gap: range, found: list[str]
    ) -> Iterator[tuple[list[str], list[str]]]:
        expected = self.words[gap.start : gap.stop]
        for tag, i1, i2, j1, j2 in SequenceMatcher(
            None, expected, found, False
        ).get_opcodes():
            if tag != "equal" and not self._allows(gap[i1:i2], found[j1:j2]):
                yield expected[i1:i2], found[j1:j2]

    def _allows(self, span: range, found: list[str]) -> bool:
        """Return whether the template allows replacing ``span`` with ``found`` (possibly empty)."""
        if not found:
            return all(
                self._is_variable[pos] or pos not in self._required for pos in span
            )
        nearby_flags = self._is_variable[max(span.start - 1, 0) : span.stop + 1]
        is_variable = all(self._is_variable[pos] for pos in span) and any(nearby_flags)
        return is_variable and not RESTRICTION_PATTERN.search(" ".join(found))


def _is_continuation(run: Run, next_run: Run) -> bool:
    n_skipped = next_run.a - (run.a + run.size)
    return (
        n_skipped >= 0
        and 0 <= next_run.b - (run.b + run.size) <= n_skipped + SECTION_WORDS
    )
