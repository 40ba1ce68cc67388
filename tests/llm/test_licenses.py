"""Tests for license scanning. The documents and license text modifications are synthetic."""

import math
import re
import textwrap

import pytest

from chartloom.llm.jobs import license_findings, read_documents
from chartloom.llm.license_templates import TAG, TEMPLATES, Template, read_license_text
from chartloom.llm.licenses import scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_words,
    make_unique_text,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import assert_rows

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def run_license_scan(spark, texts, **options):
    return scan_licenses(documents(spark, texts), **options).orderBy("doc_id").collect()


def plain(text: str) -> str:
    return re.sub("[{}]", "", text)


def verdicts(row) -> list[tuple[str, str]]:
    return [(finding.license, finding.status) for finding in row.findings]


def test_identifies_each_template_at_any_offset(spark):
    cases = [
        (template, n)
        for template in TEMPLATES
        if template.kind != TAG
        for n in (0, 1, 7, 90, 400)
    ]
    texts = [
        f"{make_unique_text(template.license, n)} {plain(template.text)} {make_unique_text(n, n)}"
        for template, n in cases
    ]
    for (template, _), row in zip(cases, run_license_scan(spark, texts)):
        assert row.licenses == [template.license], template.text
        (finding,) = row.findings
        assert row.text[finding.start : finding.end] == plain(template.text).rstrip(
            ". \n"
        )
        assert (finding.agreement, finding.differences) == (1, [])


def test_full_licenses_match_exactly_with_headings_appendices_and_filled_placeholders(
    spark,
):
    templates = [
        template for template in TEMPLATES if template.heading or template.additions
    ]
    texts = [
        "\n\n".join([template.heading, template.text, *template.additions])
        for template in templates
    ]
    filled_texts = [
        plain(re.sub(r"\{[A-Za-z\s]{,40}\}", "Example Works of Nowhere", t))
        for t in texts
    ]
    for template, row in zip(
        templates * 2, run_license_scan(spark, [*map(plain, texts), *filled_texts])
    ):
        assert verdicts(row) == [(template.license, "exact")], row.findings


def test_license_list_excludes_modified_and_negated_findings(spark):
    clause = "The Software may not be used for commercial purposes."
    apache = read_license_text("Apache-2.0")
    cases = {
        f"{MIT} {clause}": [("MIT", "modified")],
        f"{clause}\n\n{MIT}": [("MIT", "modified")],
        MIT.replace("conditions:", f"conditions: {make_unique_text(0, 60)}."): [
            ("MIT", "modified")
        ],
        MIT.replace("granted", "denied"): [("MIT", "modified")],
        "Released under the MIT License for personal use only.": [("MIT", "modified")],
        "It was never released under the MIT License.": [("MIT", "negated")],
        "It isn't, whatever you were told, to be had under the MIT License.": [
            ("MIT", "negated")
        ],
        "Not under the ISC License, but under the MIT License": [
            ("ISC", "negated"),
            ("MIT", "exact"),
        ],
        "It is not finished. Licensed under the terms of the MIT license.": [
            ("MIT", "exact")
        ],
        "Licensed under the Apache 2.0 license": [("Apache-2.0", "exact")],
        "SPDX-License-Identifier: MIT AND GPL-3.0-only": [
            ("MIT", "exact"),
            ("GPL-3.0", "exact"),
        ],
        "SPDX-License-Identifier: (X11 OR ISC WITH Own)": [
            ("X11", "exact"),
            ("ISC", "modified"),
        ],
        f"All rights reserved. {clause}": [(ALL_RIGHTS_RESERVED, "exact")],
        apache.replace("6. Trademarks.", f"{clause} 6. Trademarks."): [
            ("Apache-2.0", "modified")
        ],
        apache[: apache.index("4. Redistribution")]: [("Apache-2.0", "modified")],
        read_license_text("LGPL-3.0")
        + apache: [("LGPL-3.0", "exact"), ("Apache-2.0", "exact")],
    }
    rows = run_license_scan(spark, cases)
    assert list(map(verdicts, rows)) == list(cases.values())
    for row in rows:
        assert row.licenses == sorted(
            name for name, status in verdicts(row) if status == "exact"
        )
    assert list(map(tuple, rows[0].findings[0].differences)) == [
        ("", clause.lower().rstrip("."))
    ]


def test_compression_ranking_matches_exhaustive_alignment(spark):
    license_texts = [
        " ".join(plain(template.text).split()[:300]) for template in TEMPLATES
    ]
    texts = [
        f"{make_unique_text(edit_rate, 200)} {replace_words(text, int(edit_rate * len(text.split())), text)} {make_unique_text(text, 9)}"
        for text in license_texts
        for edit_rate in (0.05, 0.1, 0.14)
    ]
    ranked = run_license_scan(spark, texts)
    exhaustive = run_license_scan(spark, texts, min_saving=-math.inf)
    assert ranked == exhaustive
    assert (
        sum(finding.status == "modified" for row in ranked for finding in row.findings)
        > 50
    )


def test_ignores_case_line_wrapping_and_comment_markers(spark):
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")
    (row,) = run_license_scan(spark, [f"/*\n{commented}\n */"])
    assert [(finding.license, finding.agreement) for finding in row.findings] == [
        ("MIT", 1)
    ]


def test_reports_word_level_diff_for_modified_license(spark):
    modified_text = MIT.replace("free of charge", "for a fee").replace(
        " sublicense,", ""
    )
    (row,) = run_license_scan(spark, [modified_text])
    differences = [tuple(difference) for difference in row.findings[0].differences]
    assert differences == [("free of charge", "for a fee"), ("sublicense", "")]
    assert run_license_scan(spark, [modified_text], min_agreement=1)[0].licenses == []


def test_near_misses_are_not_confirmed(spark):
    near_misses = [
        "Licensed under the GNU General Public License, version 1.",
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        "Licensed under CC BY 3.0.",
        "She lost her driving license, and all her rights were reserved.",
        MIT.replace("is hereby granted", "is hereby not granted"),
        MIT[: len(MIT) // 2],
    ]
    assert [
        row.licenses for row in run_license_scan(spark, near_misses + EDGE_CASE_TEXTS)
    ] == [[]] * 17


def test_reports_each_notice_once_in_long_document(spark):
    notices = "© All rights reserved. Released under the MIT License.\n" * 150
    (row,) = run_license_scan(
        spark, [f"{make_unique_text(0, 50_000)}\n{notices}Licensed under CC BY-NC 4.0."]
    )
    assert [finding.license for finding in row.findings] == [
        ALL_RIGHTS_RESERVED,
        "MIT",
    ] * 150 + ["CC-BY-NC-4.0"]
    assert row.licenses == ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"]


def test_custom_templates_require_matching_cue(spark):
    custom_templates = [
        Template("House", "For use within the house and its garden only")
    ]
    (row,) = run_license_scan(
        spark,
        [f"Note: {custom_templates[0].text}."],
        templates=custom_templates,
        cues=["garden"],
    )
    assert row.licenses == ["House"]
    with pytest.raises(ValueError, match="cues"):
        run_license_scan(spark, [], templates=custom_templates)


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [(None, MIT)] * 2), "findings"
    )
    assert_columns_preserved(scan_licenses(docs), docs, replaced=["findings"])
    assert_rows(scan_licenses(docs).select("licenses"), [(["MIT"],)] * 2)


def test_corpus_licenses_match_substring_search(spark, large_tables):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (row.doc_id, [name for name, notice in notices.items() if notice in row.text])
        for row in read_documents(spark, large_tables).collect()
    ]
    assert_rows(
        license_findings(spark, large_tables).select("doc_id", "licenses"), expected
    )
