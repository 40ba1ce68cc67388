"""Tests for URL filtering rules. All URLs are synthetic."""

import hashlib
import re
from itertools import count, product

import pytest

from chartloom.llm.jobs import URL_RULES, expected_sql, url_verdicts
from chartloom.llm.url_filter import UrlRule, apply_url_rules, create_rules_df
from tests.llm.texts import assert_columns_preserved, with_conflicting_columns
from tests.support import assert_rows, executed_plan, make_df, query

URL_CASES = [
    (
        "https://A.Example.ORG/es/X?q#f",
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/155",
        "example.org",
        "/en/155",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("://É.com/de/#x://b.org/", "É.com", "/de/", "com/de/", "block"),
    ("http://com/de", "com", "/de", None, "allow"),
    ("http:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, urls, rules, **options):
    pages = make_df(spark, "url string", [(url,) for url in urls])
    return apply_url_rules(pages, create_rules_df(spark, rules), **options)


def test_example_urls_get_expected_verdicts(spark):
    assert_rows(
        run_url_filter(spark, [row[0] for row in URL_CASES], URL_RULES), URL_CASES
    )


def test_verdicts_are_unchanged_with_skewed_urls_and_shuffle_join(
    spark, nothing_is_small
):
    rows = URL_CASES + URL_CASES[:1] * 900
    assert_rows(run_url_filter(spark, [row[0] for row in rows], URL_RULES), rows)


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        *[UrlRule("block", "net", "/ab"), UrlRule("allow", "X.net", "/")] * 2,
        *[UrlRule("allow", "y.net", None), UrlRule("block", "y.net", "")],
        *[UrlRule("allow", None, "/"), UrlRule(None, "z.net", "/")],
    ]
    verdicts = run_url_filter(
        spark, ["a://x.net/ab", "a://y.net", "a://z.net/"], rules, default="block"
    )
    assert_rows(
        verdicts.select("rule", "verdict"),
        [("x.net/", "allow"), ("y.net", "block"), (None, "block")],
    )


def test_hash_prefix_collision_does_not_match_rule(spark):
    host_by_prefix = {}
    for n in count():
        host = f"h{n}.net"
        colliding_host = host_by_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    verdicts = run_url_filter(
        spark,
        [f"a://{host}/", f"a://{colliding_host}/"],
        [UrlRule("block", colliding_host, "/")],
    )
    assert_rows(
        verdicts.select("host", "verdict"), [(host, "allow"), (colliding_host, "block")]
    )


def test_handles_very_long_url_and_empty_rules(spark):
    url = f"http://{'a.' * 20_000}com/de/{'x/' * 20_000}"
    assert run_url_filter(spark, [url], URL_RULES).first().rule == "com/de/"
    assert run_url_filter(spark, [url], []).first().verdict == "allow"


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", "a/b", "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError, match="A rule must"):
        run_url_filter(spark, [], [UrlRule(*rule)])


def test_handles_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_df(spark, "url string", [("a://org/",)]), "host", "digest", "winner"
    )
    assert_columns_preserved(
        apply_url_rules(pages, create_rules_df(spark, URL_RULES)),
        pages,
        replaced=["host"],
    )


def test_job_matches_sql_without_python_udfs_or_nested_loop_joins(spark, medium_tables):
    verdicts = url_verdicts(spark, medium_tables)
    assert_rows(verdicts, query(medium_tables, expected_sql("url_verdicts")))
    plan = executed_plan(verdicts)
    assert not any(
        node in plan for node in ["Python", "Arrow", "RDD", "NestedLoop", "Cartesian"]
    )


def test_verdicts_match_brute_force(spark):
    hosts = [
        "org",
        "Example.org",
        "a.example.ORG",
        "myexample.org",
        "com",
        "b.com",
        "org.com",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/x",
        "/en/1",
        "/en/12",
        "/EN/1",
        "/fr/",
        "/de/a/b",
        "/x/de/",
    ]
    urls = list(
        map(
            "".join,
            product(["http://", ":/"], hosts, paths, ["", "?/de/", "#a://com/"]),
        )
    )
    expected = []
    for url in urls:
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        matching_rules = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in URL_RULES
            if f".{host.lower()}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((url, host.lower(), path, *longest_match))
    assert_rows(run_url_filter(spark, urls, URL_RULES), expected)
