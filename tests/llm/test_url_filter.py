"""Tests for URL rule matching, aliases and precedence. All URLs are fictional."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, table
from wakeline.llm.url_filter import (
    UrlRules,
    normalize_url,
    extract_redirect_targets,
    classify_urls,
    build_rule_table,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
RULES = [
    ("block", "bad.test/"),
    ("allow", "bad.test/ok/"),
    ("allow", "good.test/"),
    ("block", "test/spam"),
]


def canonical_link_html(target: str) -> str:
    return f'<head><link href="{target}" rel="canonical"></head>'


def collect_verdicts(spark, pages, **options) -> dict:
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)),
        build_rule_table(spark, RULES),
        **options,
    )
    return {
        row.page_id: (row.rule, row.verdict, row.alias_rule)
        for row in classified_df.collect()
    }


def test_longest_rule_takes_precedence_and_invalid_urls_get_default(spark, any_size):
    pages = [
        (1, "http://WWW.Bad.Test/x?y#z", None),
        (1, "http://WWW.Bad.Test/x?y#z", None),
        (2, "https://bad.test/ok/1", ""),
        (3, "https://notbad.test/", "x" * 2_000_000),
        (4, "https://bad.test", None),
        (5, "https://a.b.good.test/spam", None),
        (6, None, canonical_link_html("https://bad.test/")),
        (7, "bad.test/x", None),
        (None, "https://a.test/spammer", None),
    ]
    assert collect_verdicts(spark, pages) == {
        1: ("bad.test/", "block", None),
        2: ("bad.test/ok/", "allow", None),
        3: (None, "allow", None),
        4: (None, "block", "bad.test/"),
        5: ("good.test/", "allow", None),
        6: (None, "allow", None),
        7: (None, "allow", None),
        None: ("test/spam", "block", None),
    }


def test_blocks_propagate_in_both_directions_unless_alias_is_allowed(spark):
    pages = [
        (1, "http://a.test/1", canonical_link_html("//b.test/2")),
        (
            2,
            "https://b.test/2#top",
            '<META HTTP-EQUIV="Refresh" CONTENT="0; URL=https://bad.test/never-crawled">',
        ),
        (3, "http://c.test/3", None),
        (4, "http://d.test/4", canonical_link_html("https://bad.test/shared")),
        (5, "http://good.test/5", canonical_link_html("https://bad.test/shared")),
        (6, "http://bad.test/shared", None),
        (
            7,
            "http://e.test/7",
            f"<!-- {canonical_link_html('https://bad.test/')} --><a href='https://bad.test/'>",
        ),
        (8, "http://bad.test:443/x", None),
        (9, "http://bad.test/x?utm_source=feed", None),
    ]
    hops = [
        "http://bad.test/start",
        *(f"http://hop.test/{n}" for n in range(6)),
        "http://c.test/3",
    ]
    redirects = table(
        spark,
        "url string, target string",
        [*zip(hops, hops[1:]), (None, hops[0]), (hops[0], None)],
    )
    assert collect_verdicts(spark, pages, redirects=redirects) == {
        1: (None, "block", "bad.test/"),
        2: (None, "block", "bad.test/"),
        3: (None, "block", "bad.test/"),
        4: (None, "allow", "good.test/"),
        5: ("good.test/", "allow", None),
        6: ("bad.test/", "block", None),
        7: (None, "allow", None),
        8: (None, "block", "bad.test/"),
        9: ("bad.test/", "block", None),
    }


def test_verdicts_on_random_link_graph_match_brute_force(spark, any_size):
    rng = random.Random(0)
    rule_by_host = {
        "bad.test": ("bad.test/", "block"),
        "good.test": ("good.test/", "allow"),
    }
    hosts = rng.choices(["a.test", "bad.test", "good.test"], (20, 3, 1), k=300)
    links = {
        n: rng.choice([0, *rng.choices(range(300), k=5)])
        for n in range(250)
        if rng.random() < 0.6
    }
    urls = [f"http://{host}/{n}" for n, host in enumerate(hosts)]
    pages = [
        (n, urls[n], canonical_link_html(urls[links[n]]) if n in links else None)
        for n in range(250)
    ]
    components = find_connected_components(range(300), links.items())
    expected = {}
    for n in range(250):
        reachable_rules = [
            rule_by_host[host]
            for host in ("good.test", "bad.test")
            if host in {hosts[m] for m in components[n]}
        ]
        alias_rule, verdict = (*reachable_rules, (None, "allow"))[0]
        expected[n] = (
            (*rule_by_host[hosts[n]], None)
            if hosts[n] in rule_by_host
            else (None, verdict, alias_rule)
        )
    assert (
        collect_verdicts(spark, pages) == expected and len(set(expected.values())) == 5
    )


def test_resolves_links_to_absolute_urls(spark):
    links = {
        "/x?a=1&amp;gclid=2": "h.test/x?a=1",
        "x": "h.test/a/b/x",
        "./x": "h.test/a/b/x",
        "../x": "h.test/a/x",
        "../../../x": "h.test/x",
        "?p=2": "h.test/a/b/c?p=2",
        "HTTP://O.test:80": "o.test/",
        "#top": None,
        "mailto:x@h.test": None,
    }
    pages = table(
        spark,
        "link string, html string",
        [(link, canonical_link_html(link)) for link in links],
    )
    target = F.get(
        extract_redirect_targets(F.lit("http://h.test/a/b/c?p=1"), F.col("html")), 0
    )
    assert_same_rows(pages.select("link", normalize_url(target)), links.items())


def test_empty_inputs_and_custom_default_verdict(spark):
    assert collect_verdicts(spark, []) == {}
    pages = table(spark, PAGE_SCHEMA, [(1, "http://a.test/", None)])
    assert [
        row.verdict
        for row in classify_urls(
            pages, build_rule_table(spark, []), default="block"
        ).collect()
    ] == ["block"]
    with pytest.raises(ValueError):
        classify_urls(pages, build_rule_table(spark, []), default="maybe")


def test_skewed_host_matches_longest_rule_without_collecting_rule_list(spark, any_size):
    rng = random.Random(0)
    hosts = ["org", "a.org", *["big.org", "x.big.org"] * 20]

    def random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("abé", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), random_path(5))
        for _ in range(200)
    ]
    url_parts = [
        (rng.choice([*hosts[:4], "y.x.big.org", "notbig.org", "net"]), random_path(7))
        for _ in range(300)
    ]
    expected = [("", "", None, None)]
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(domain + prefix), verdict == "allow", domain + prefix)
            for verdict, domain, prefix in matching_rules
        ]
        _, allows, rule = max(ranked, default=(0, None, None))
        expected.append((host, path, rule, allows))
    rules_df = table(
        spark,
        "verdict string, rule string",
        [(verdict, host + prefix) for verdict, host, prefix in rules],
    )
    index = UrlRules(rules_df, listed_per_host=20)
    urls = table(
        spark,
        "url string",
        [(None,), *((f"https://{host}{path}",) for host, path in url_parts)],
    )
    assert_same_rows(
        index.apply(urls).select("host", "path", "rule", "allows"), expected
    )
    assert_same_rows(index._by_host.table.select("domain"), [("org",), ("a.org",)])
