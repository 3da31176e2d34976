"""All pages, hosts and redirects in these tests are synthetic."""

import random
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from wattfleet.llm import queries
from wattfleet.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_table
from wattfleet.llm.urls import extract_declared_aliases, resolve

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
REDIRECTS_SCHEMA = {"url": pa.string(), "target": pa.string()}
RULES = [
    (BLOCK, "bad.test", "/"),
    (ALLOW, "bad.test", "/open/"),
    (BLOCK, "bad.test", "/open/ads"),
    (ALLOW, "Good.test", ""),
    (BLOCK, "tie.test", "/"),
    (ALLOW, "tie.test", "/"),
]


def make_canonical_link_html(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    cases = [
        (
            "HTTP://WWW.Bad.Test/Page?x=/open/#y",
            "www.bad.test",
            "/Page",
            "bad.test/",
            BLOCK,
        ),
        ("http://bad.test/open/1", "bad.test", "/open/1", "bad.test/open/", ALLOW),
        (
            "http://bad.test/open/ads2",
            "bad.test",
            "/open/ads2",
            "bad.test/open/ads",
            BLOCK,
        ),
        ("http://notbad.test/", "notbad.test", "/", None, ALLOW),
        ("http://good.test?to=http://bad.test/", "good.test", "", "good.test", ALLOW),
        ("http://tie.test/", "tie.test", "/", "tie.test/", ALLOW),
        ("http://Ä.test/a\nb", "Ä.test", "/a\nb", None, ALLOW),
        (
            "http://" + "a." * 20_000 + "bad.test/",
            "a." * 20_000 + "bad.test",
            "/",
            "bad.test/",
            BLOCK,
        ),
        ("bad.test/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = table(
        spark,
        [
            (n, case[0], "<link " * 50_000 if n == 3 else None)
            for n, case in indexed_cases
        ],
        PAGES_SCHEMA,
    )

    verdicts = apply_url_rules(
        with_clashing_columns(pages), create_rules_table(spark, RULES)
    )

    assert collect_sorted_tuples(verdicts) == sort_rows(
        (n, *case[1:], None) for n, case in indexed_cases
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark, either_plan):
    pages = [
        (1, "http://copy.test/1", make_canonical_link_html("http://bad.test/story")),
        (2, "http://copy.test/2", '<meta http-equiv="Refresh" content="0; URL=1">'),
        (3, "https://COPY.test/2?utm_source=feed#top", None),
        (4, "http://copy.test/2?page=2", None),
        (5, "http://hop.test/0", None),
        (
            6,
            "http://both.test/",
            make_canonical_link_html("http://good.test/a")
            + make_canonical_link_html("http://bad.test/b"),
        ),
        (7, "http://bad.test/b", None),
        (8, None, make_canonical_link_html("http://bad.test/story")),
        (9, "http://landing.test/", None),
    ]
    hops = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(40)]
    redirects = [*hops, ("http://hop.test/40", "//bad.test/x")]
    redirects += [("http://bad.test/y", "http://landing.test"), (None, "/")]

    verdicts = apply_url_rules(
        table(spark, pages, PAGES_SCHEMA),
        create_rules_table(spark, RULES),
        table(spark, redirects, REDIRECTS_SCHEMA),
    )

    assert collect_sorted_tuples(
        verdicts, "page_id", "verdict", "rule", "alias_rule"
    ) == [
        (1, BLOCK, None, "bad.test/"),
        (2, BLOCK, None, "bad.test/"),
        (3, BLOCK, None, "bad.test/"),
        (4, ALLOW, None, None),
        (5, BLOCK, None, "bad.test/"),
        (6, ALLOW, None, "good.test"),
        (7, BLOCK, "bad.test/", None),
        (8, ALLOW, None, None),
        (9, BLOCK, None, "bad.test/"),
    ]


def test_verdicts_match_union_find_on_random_graph(spark):
    rng = random.Random(1)
    urls = [
        f"http://{rng.choices(['bad', 'good', 'other'], [6, 2, 92])[0]}.test/{n}"
        for n in range(600)
    ]
    edges = [tuple(rng.choices(urls, k=2)) for _ in range(330)]
    parents = {url: url for url in urls}

    def find_root(url: str) -> str:
        return url if parents[url] == url else find_root(parents[url])

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    direct_verdicts = {
        url: BLOCK if "bad" in url else ALLOW for url in urls if "other" not in url
    }

    def get_expected_verdict(url: str) -> str:
        alias_actions = {
            action
            for matched_url, action in direct_verdicts.items()
            if find_root(matched_url) == find_root(url)
        }
        return direct_verdicts.get(url, BLOCK if alias_actions == {BLOCK} else ALLOW)

    html_by_url = {
        url: "".join(
            make_canonical_link_html(target)
            for source, target in edges[::2]
            if source == url
        )
        for url in urls
    }
    pages = table(
        spark, [(n, url, html_by_url[url]) for n, url in enumerate(urls)], PAGES_SCHEMA
    )
    verdicts = apply_url_rules(
        pages,
        create_rules_table(spark, RULES),
        table(spark, edges[1::2], REDIRECTS_SCHEMA),
    )
    assert collect_sorted_tuples(verdicts, "page_id", "verdict") == sort_rows(
        enumerate(map(get_expected_verdict, urls))
    )
    assert any(
        get_expected_verdict(url) == BLOCK for url in urls if url not in direct_verdicts
    )


def test_alias_extraction_ignores_comments_scripts_and_unrelated_tags(spark):
    html = f"""<LINK HREF='/a?x=1&amp;y=2' REL=canonical><link rel="stylesheet" href="s.css">
        <!-- {make_canonical_link_html("/commented")} --><script>write('{make_canonical_link_html("/scripted")}')</script>
        <meta content="5;url='/b'" http-equiv=refresh><meta http-equiv="refresh" content="30">"""
    assert spark.range(1).select(extract_declared_aliases(lit(html))).first()[0] == [
        "/a?x=1&y=2",
        "/b",
    ]


def test_link_resolution_matches_urljoin(spark):
    bases = ["http://a.test/b/c/d?q", "https://a.test"]
    links = (
        "g ./g g/ /g //h.test/g ?y g?y/../z#s #s .. ../g ../../../g ftp://x/y".split()
    )
    pairs = [(base, link) for base in bases for link in links]
    resolved = table(spark, pairs, REDIRECTS_SCHEMA).select(
        "*", resolve(col("target"), col("url"))
    )
    assert collect_sorted_tuples(resolved) == sort_rows(
        (*pair, urljoin(*pair)) for pair in pairs
    )


def test_handles_empty_tables_and_rejects_unknown_actions(spark):
    page = table(spark, [(1, "http://bad.test/")], PAGES_SCHEMA)
    assert apply_url_rules(
        table(spark, [], PAGES_SCHEMA), create_rules_table(spark, RULES)
    ).isEmpty()
    assert apply_url_rules(page, create_rules_table(spark, [])).first().verdict == ALLOW
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(page, create_rules_table(spark, [("deny", "bad.test", "/")]))


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir).drop("alias_rule")
    assert_same_rows(verdicts, run_sql(data_dir, queries.OWN_VERDICTS_SQL))
