"""License detection using conditional compression.

The text around each keyword is a candidate block. It is compressed once on its own and once with
each template as a raw Zstandard dictionary. A block compresses better with a template it quotes,
so templates are scored by bytes saved. Candidates are then verified word by word, and surrounding
sentences are checked for negations and added restrictions. Documents are scanned independently,
with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chartloom.functions.columns import prevent_filter_pushdown
from chartloom.llm.license_templates import (
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    LICENSE_VARIANT_WORDS,
    RESTRICTION_PATTERN,
    TAG,
    TEMPLATES,
    TERMS,
    USAGE_PATTERN,
    Template,
)
from chartloom.llm.license_wording import (
    SECTION_WORDS,
    WORD_PATTERN,
    Match,
    Passage,
    TokenizedTemplate,
    normal,
)
from chartloom.llm.rows import unwrap_rows, wrap_rows

EXACT = "exact"
MODIFIED = "modified"
NEGATED = "negated"

# Setting a target length makes the fast strategy leave literals uncompressed, so savings reflect
# only matched bytes. Noise from entropy coding would otherwise mask a short notice.
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 6,
    "hash_log": 12,
    "window_log": 17,
}
_SENTENCE_END_PATTERN = re.compile(r"[.!?;](?=\s)|\n[^\w\n]*\n")
_CLAUSE_START_PATTERN = re.compile(
    rf"(?i){_SENTENCE_END_PATTERN.pattern}|, and\b|\bbut\b"
)
_PARAGRAPH_END_PATTERN = re.compile(r"\n[^\w\n]*\n\W*")
# Matches one license in an SPDX expression, with its preceding operator and optional exception.
_SPDX_TERM_PATTERN = re.compile(
    r"(?::|[ \t)]+(?:AND|OR|and|or)\b)[ \t(]*"
    r"(?P<name>[\w.-]*\w)\+?(?:[ \t]+(?P<exception>WITH[ \t]+[\w.-]*\w))?"
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "status": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "agreement": pa.float64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


class _Finding(NamedTuple):
    license: str
    status: str
    start: int
    end: int
    saved_bytes: int
    agreement: float
    differences: list[tuple[str, str]]


def _build_compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    # The baseline uses a dictionary of spaces so that both sizes come from the same match finder.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _to_padded_bytes(words: Sequence[str]) -> bytes:
    """Encode words, padding with spaces so that a barely compressible block is not stored raw."""
    encoded = f" {' '.join(words)}".encode()
    return encoded + b" " * (32 + len(encoded) // 32)


class _TemplateDictionary:
    """A raw compression dictionary built from a template.

    ``least_saving`` is the minimum number of bytes saved on an exact copy of any of its sections.
    """

    def __init__(self, template: Template, baseline: zstandard.ZstdCompressor):
        self.wording = TokenizedTemplate(template)
        words = self.wording.words
        self.compressor = _build_compressor(_to_padded_bytes(words))
        blocks = (
            _to_padded_bytes(words[span.start : span.stop])
            for span in self.wording.sections
        )
        self.least_saving = min(
            len(baseline.compress(block)) - len(self.compressor.compress(block))
            for block in blocks
        )


class _ConfirmedMatch(NamedTuple):
    template: Template
    saved_bytes: int
    match: Match


def _has_license_name_mismatch(match: Match) -> bool:
    """Return whether a notice differs from its template in license variant or version."""
    changed = (
        set(expected.split()) ^ set(found.split())
        for expected, found in match.differences
    )
    return any(
        word in LICENSE_VARIANT_WORDS or word[0].isdigit()
        for words in changed
        for word in words
    )


def _find_added_restrictions(before: str, after: str) -> list[tuple[str, str]]:
    """Return sentences that restrict usage in a finding's paragraph or the adjacent ones."""
    paragraphs = [
        *_PARAGRAPH_END_PATTERN.split(before)[-2:],
        *_PARAGRAPH_END_PATTERN.split(after)[:2],
    ]
    sentences = (
        s for paragraph in paragraphs for s in _SENTENCE_END_PATTERN.split(paragraph)
    )
    clauses = (
        s
        for s in sentences
        if RESTRICTION_PATTERN.search(s) and USAGE_PATTERN.search(s)
    )
    return [
        ("", " ".join(map(normal, WORD_PATTERN.findall(clause)))) for clause in clauses
    ]


def _parse_spdx_tag(text: str, tag: _Finding) -> Iterator[_Finding]:
    """Yield a finding for each license in the SPDX expression that follows a tag."""
    end = tag.end
    while match := _SPDX_TERM_PATTERN.match(text, end):
        end = match.end()
        spdx_id = re.sub("-(only|or-later)$", "", match["name"])
        differences = [("", match["exception"])] if match["exception"] else []
        status = MODIFIED if differences else EXACT
        yield _Finding(
            spdx_id, status, match.start("name"), end, tag.saved_bytes, 1.0, differences
        )


def _classify_findings(
    passage: Passage, confirmed: list[_ConfirmedMatch]
) -> Iterator[_Finding]:
    """Yield findings classified as exact, modified or negated, using the surrounding text."""
    text, tokens = passage.text, passage.tokens
    starts = [tokens[hit.match.first].start() for hit in confirmed] + [passage.end]
    ends = [passage.start] + [tokens[hit.match.end - 1].end() for hit in confirmed]
    gaps = [text[end:start] for end, start in zip(ends, starts)]
    for i, (template, saving, match) in enumerate(confirmed):
        before, after = gaps[i : i + 2]
        differences = match.differences + (
            _find_added_restrictions(before, after) if template.grants else []
        )
        status = MODIFIED if differences else EXACT
        if NEGATION_PATTERN.search(_CLAUSE_START_PATTERN.split(before)[-1]):
            status = NEGATED
        span = starts[i], ends[i + 1]
        finding = _Finding(
            template.license, status, *span, saving, match.agreement, differences
        )
        yield from _parse_spdx_tag(text, finding) if template.kind == TAG else [finding]


class _LicenseScanner:
    """Reusable scanner that matches texts against license templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        cue_regex: str,
        min_agreement: float,
        min_saving: float,
    ):
        self._plain = _build_compressor()
        self._dictionaries = [
            _TemplateDictionary(template, self._plain) for template in templates
        ]
        self._cue = re.compile(cue_regex)
        self._min_agreement = min_agreement
        self._min_saving = min_saving
        full_texts = (" ".join([t.heading, t.text, *t.additions]) for t in templates)
        # Maximum distance from any template text to a keyword, doubled to allow for comment markers.
        self._reach = 2 * max(
            len(gap) for text in full_texts for gap in self._cue.split(text)
        )

    def scan(self, text: str) -> list[_Finding]:
        """Return the license findings in order of position."""
        passages = self._passages(text)
        return [
            finding
            for p in passages
            for finding in _classify_findings(p, self._confirmed(p))
        ]

    def _passages(self, text: str) -> Iterator[Passage]:
        """Return the passages around keyword matches, merging any that overlap."""
        spans: list[list[int]] = []
        for match in self._cue.finditer(text):
            start = max(match.start() - self._reach, 0)
            end = match.end() + self._reach
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end])
        return (Passage(text, *span) for span in spans)

    def _winners(self, words: list[str]) -> dict[_TemplateDictionary, int]:
        """Map each template that meets the savings threshold to its best saving on any block."""
        cue_sections = {
            i // SECTION_WORDS for i, word in enumerate(words) if self._cue.search(word)
        }
        best_savings = {}
        for section in sorted(cue_sections):
            start = max(section - 1, 0) * SECTION_WORDS
            end = (section + 2) * SECTION_WORDS
            block = _to_padded_bytes(words[start:end])
            baseline_size = len(self._plain.compress(block))
            for dictionary in self._dictionaries:
                saving = baseline_size - len(dictionary.compressor.compress(block))
                if saving >= max(
                    self._min_saving * dictionary.least_saving,
                    best_savings.get(dictionary, saving),
                ):
                    best_savings[dictionary] = saving
        return best_savings

    def _confirmed(self, passage: Passage) -> list[_ConfirmedMatch]:
        """Return verified matches in order, resolving overlaps by the most matching words."""
        hits = [
            _ConfirmedMatch(dictionary.wording.template, saving, match)
            for dictionary, saving in self._winners(passage.words).items()
            for match in dictionary.wording.matches(passage, self._min_agreement)
            if dictionary.wording.template.kind == TERMS
            or not _has_license_name_mismatch(match)
        ]
        hits.sort(
            key=lambda hit: (hit.match.n_equal, hit.match.agreement, hit.saved_bytes)
        )
        selected = []
        covered = bytearray(len(passage.words))
        for hit in reversed(hits):
            start, end = hit.match.first, hit.match.end
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                selected.append(hit)
        return sorted(selected, key=lambda hit: hit.match.first)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_agreement: float = 0.85,
    min_saving: float = 0.25,
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with the licenses it quotes or names, and details of each match.

    Matching ignores case, punctuation and whitespace. A finding is ``negated`` if its sentence
    negates it, ``modified`` if any word differs or a nearby sentence restricts usage, and
    ``exact`` otherwise. Negations and restrictions are detected with English keywords, so the
    results are not legal advice.

    Texts are scanned without truncation. Null or empty texts have no findings, duplicate rows get
    identical findings, and empty input produces empty output. Other columns are passed through
    unless their names collide with an output column.

    Args:
        cues: Keyword substrings that mark candidate blocks. Every template must contain one.
        min_agreement: Minimum fraction of a template section's words that must match.
        min_saving: Minimum compression saving for a template to be compared word by word, as a
            fraction of its smallest saving on an exact copy of one of its sections.

    Returns:
        The documents with ``licenses``, the sorted distinct identifiers of the exact findings,
        and all ``findings``. Each finding has ``license`` and ``status``; ``start`` and ``end``,
        as zero-based code point offsets; ``saved_bytes``; word-level ``agreement``; and
        ``differences``, the ``expected`` and ``found`` words of each change or addition.
    """
    cue_regex = "(?i)" + "|".join(map(re.escape, cues))
    if not templates or not all(
        re.search(cue_regex, template.text) for template in templates
    ):
        raise ValueError(
            "A scan needs templates, and every template needs one of the cues."
        )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, cue_regex, min_agreement, min_saving)
        for texts in batches:
            has_cue = pc.match_substring_regex(texts, cue_regex).to_pylist()
            results = [
                scanner.scan(text.as_py()) if hit else []
                for text, hit in zip(texts, has_cue)
            ]
            yield pa.array(results, _FINDINGS_TYPE)

    findings = find_licenses(F.make_valid_utf8(F.col("row")[text_column]))
    scanned_df = wrap_rows(docs).withColumn(
        "findings", prevent_filter_pushdown(findings)
    )
    exact_findings = F.filter("findings", lambda finding: finding["status"] == EXACT)
    licenses = F.array_sort(F.array_distinct(exact_findings["license"]))
    return unwrap_rows(scanned_df, licenses=licenses, findings=F.col("findings"))
