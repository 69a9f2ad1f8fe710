"""Tests for URL rules and path templates. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from blotter.llm.queries import URL_RULES
from blotter.llm.url_filter import classify_urls
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_df


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "://com/de/\n/x://org/": ("com", "/de/\n/x://org/", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_df(spark, enumerate(expected), "page_id long, url string"), URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == list(
        expected.values()
    )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_unlabelled_pages_inherit_template_verdict(request, session):
    spam_labels = {f"a.test/cart/{n}": True for n in range(40)} | {
        f"a.test/news/{n}.html": False for n in range(80)
    }
    spam_labels |= {
        f"a.test/tag/{tag}/{n}": True
        for tag in ("red", "green", "blue")
        for n in range(10)
    }
    spam_labels |= {f"a.test/user/{'x' * n}": True for n in range(1, 30)}
    spam_labels |= {
        f"a.test/shop/{segment}/{n}": segment == "ads"
        for segment in ("ads", "help")
        for n in range(20)
    }
    spam_labels |= {f"b.test/{n}": n % 2 == 0 for n in range(40)} | {
        "c.test/1": True,
        "c.test/2": True,
    }
    expected = {
        "a.test/cart/999": ("/cart/{n}", "block"),
        "a.test/news/999.html": ("/news/{n}.html", "allow"),
        **{f"a.test/tag/unseen/{n}": ("/tag/*/{n}", "block") for n in range(3)},
        "a.test/user/someone": ("/user/*", "block"),
        "a.test/shop/ads/999": ("/shop/ads/{n}", "block"),
        "a.test/shop/help/999": ("/shop/help/{n}", "allow"),
        "a.test/cart/0a1b2c3d-0000-4000-8000-00000000abcd/x": ("/cart/{id}/*", "allow"),
        "b.test/999": ("/{n}", "allow"),
        "c.test/999": ("/{n}", "allow"),
        "d.test/cart/999": ("/*/{n}", "allow"),
    }
    rows = [
        (url, f"https://{url}", spam_labels.get(url))
        for url in [*spam_labels, *expected]
    ]
    pages_df = make_df(
        request.getfixturevalue(session),
        rows,
        "page_id string, url string, spam boolean",
    )
    classified_df = classify_urls(pages_df, [], label=col("spam")).filter(
        col("page_id").isin(*expected)
    )
    assert {
        row.page_id: (row.template, row.verdict) for row in classified_df.collect()
    } == expected
