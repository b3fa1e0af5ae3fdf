"""Test URL rules on hand-written cases, and template learning on synthetic sites."""

from __future__ import annotations

from collections import Counter

from starmart.llm.queries import URL_RULES
from starmart.llm.url_filter import TreeSettings, classify_urls
from tests.llm.corpora import table

PAGES = "page_id long, url string"
LABELS = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/x" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("HTTP://A.Example.NET/de/X?q=/en/", "a.example.net", "/de/X", "net/", "block"),
        (
            "http://a.example.net/en/1#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://b.net/", "example.net", "", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "http://É.example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        (f"http://x.org/fr{deep_path}", "x.org", f"/fr{deep_path}", "org/fr/", "allow"),
    ]
    pages_df = table(
        spark, [(page_id, case[0]) for case in cases for page_id in (1, 1, None)], PAGES
    )
    pages_df = pages_df.selectExpr("*", "'x' AS host", "0 AS verdict")
    labels_df = table(spark, [(None, True), ("http://magnet/", None)], LABELS)
    actual = classify_urls(
        pages_df, labels_df, URL_RULES, TreeSettings(levels=1)
    ).collect()
    expected = [(page_id, *case[1:]) for case in cases for page_id in (1, 1, None)]
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_templates_propagate_labels_to_unseen_pages(spark):
    slugs = [a + b for a in "klmnop" for b in "rstuv"]
    labels = [
        *((f"http://shop.org/article/{n}.html", n == 0) for n in range(60)),
        *((f"http://shop.org/tag/{slug}", True) for slug in slugs),
        # Each of these path prefixes has too few labels to be blocked on its own.
        *(
            (f"http://farm.org/{slug}/{n}", True)
            for slug in [*slugs[:9], "fr"]
            for n in range(2)
        ),
        *((f"http://good.org/tag/{slug}", False) for slug in slugs),
        *[("http://once.org/page/1", True)] * 20,
    ]
    expected = {
        "http://shop.org/article/999.html": ("/article/{n}.html", "allow"),
        "http://shop.org/tag/unseen": ("/tag/*", "block"),
        "http://shop.org/about": ("/*", "allow"),
        "http://farm.org/kr/77": ("/*/{n}", "block"),
        "http://farm.org/fr/77": ("/*/{n}", "allow"),
        "http://good.org/tag/unseen": ("/tag/*", "allow"),
        "http://once.org/page/2": ("/page/{n}", "allow"),
        "http://ids.org/0123456789abcdef0123": ("/{id}", "allow"),
    }
    unlabelled = [
        f"http://farm.org/{slug}/{n}" for slug in slugs[:9] for n in range(2, 10)
    ]
    urls = [*expected, *unlabelled, *(url for url, _ in labels)]
    pages_df = table(spark, enumerate(urls), PAGES)
    classified_df = classify_urls(pages_df, table(spark, labels, LABELS), URL_RULES)
    actual = {
        urls[row.page_id]: (row.template, row.verdict)
        for row in classified_df.collect()
    }
    assert {url: actual[url] for url in expected} == expected


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(table(spark, [], PAGES), table(spark, [], LABELS)).collect() == []
    )
