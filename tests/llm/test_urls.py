from __future__ import annotations

from dataclasses import replace

import pytest

from strongroom.llm.bloom import BloomFilter
from strongroom.llm.urls import UrlRule, classify_urls, with_url_parts
from tests.llm.corpus import table, sort_rows

PAGE_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.example.org", "/e"),
]


@pytest.mark.parametrize("broadcast_blocks", [0, 1000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    strained, broadcast_blocks
):
    bloom = replace(
        BloomFilter.of(strained.range(2000), "id"), broadcast_blocks=broadcast_blocks
    )
    probed_df = bloom.probe(strained.range(22_000), "id")
    candidate_ids = [row.id for row in probed_df.filter("possible").collect()]
    assert set(range(2000)) <= set(candidate_ids)
    assert len(candidate_ids) < 2000 + 20_000 / 300


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "https://example.com/a?x=1&y=2",
        "http://me:pw@WWW.Example.COM.:443/a//?y=2&utm_source=z&&x=1&ref=f#top",
        "https://m.example.com/a/?x=1&y=2",
    ]
    distinct_urls = [
        "https://example.com/A",
        "https://m.com?referrer=1",
        "https://example.com:8080/",
    ]
    parsed_df = with_url_parts(
        table(spark, list(enumerate(equivalent_urls + distinct_urls)), PAGE_SCHEMA),
        ["page_id"],
    )
    assert [row.canonical for row in parsed_df.orderBy("page_id").collect()] == [
        *["example.com/a?x=1&y=2"] * 3,
        *["example.com/A", "m.com?referrer=1", "example.com:8080"],
    ]


def test_rules_take_precedence_over_blocklist(spark):
    cases = {
        "http://X.Example.ORG/es/1?q=/#f": (
            "x.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://listed.org/": ("listed.org", "/", "org/", "allow"),
        "http://listed.org": ("listed.org", "", None, "block"),
        "a?b://É.net#/x://y": ("É.net", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        f"http://n.net/{'a/' * 50_000}": ("n.net", f"/{'a/' * 50_000}", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = table(
        spark, [("https://www.listed.org",)] * 2 + [(None,), ("junk",)], "url string"
    )
    result_df = classify_urls(
        table(spark, list(enumerate(cases)), PAGE_SCHEMA), blocklist, RULES
    )
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_join_eliminates_bloom_false_positives_and_preserves_rows(strained):
    rows = [(n, f"http://h.net/{n}") for n in range(600)] + [
        (None, "http://h.net/0")
    ] * 300
    blocklist = table(strained, [(url,) for _, url in rows[:600:2]], "url string")
    result_df = classify_urls(
        table(strained, rows, PAGE_SCHEMA), blocklist, bits_per_url=3
    )
    assert sort_rows(result_df.select("page_id", "listed").collect()) == sort_rows(
        (page_id, (page_id or 0) % 2 == 0) for page_id, _ in rows
    )


def test_empty_tables(spark):
    pages = table(spark, [(1, "http://a.net/")], PAGE_SCHEMA)
    assert classify_urls(pages, pages.limit(0)).first().verdict == "allow"
    assert classify_urls(pages.limit(0), pages, RULES).collect() == []
