"""Test URL rule matching and classifier accuracy on held-out data. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm import corpora
from tillscope.llm import queries
from tillscope.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    fit_url_classifier,
    classify_urls,
)
from tillscope.sources.dataset import read_table
from tillscope.support.frames import create_small_dataframe

LABELLED_URL_SCHEMA = "url string, verdict string"
BLOCK_ALL_CLASSIFIER = UrlClassifier([0.0], 9.0)
LONG_PATH = "/" + "é" * 100_000

CASES = [
    ("http://Shop.COM/a?b#c", "shop.com", "/a", "com/", ALLOW),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", BLOCK),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("://net/es/x://com/", "net", "/es/x://com/", "net/es/", BLOCK),
    ("http://a.com?/x", "a.com", "", None, BLOCK),
    ("http://a.com:80/", "a.com:80", "/", None, BLOCK),
    ("http://ÉA.org/\n#/", "Éa.org", "/\n", None, BLOCK),
    (f"http://a.com{LONG_PATH}", "a.com", LONG_PATH, "com/", ALLOW),
    ("a.com/x", "", "", None, BLOCK),
    ("", "", "", None, BLOCK),
    (None, "", "", None, BLOCK),
    (None, "", "", None, BLOCK),
]


def test_applies_longest_matching_rule_with_classifier_fallback(spark):
    rows = [(url, "theirs", "theirs", "theirs") for url, *_ in CASES]
    pages = create_small_dataframe(
        spark, rows, "url string, host string, verdict string, grams string"
    )
    classified = classify_urls(pages, queries.URL_RULES, BLOCK_ALL_CLASSIFIER)
    assert (
        classified.select("url", "host", "path", "rule", "verdict").collect() == CASES
    )
    assert classified.select("grams").distinct().collect() == [("theirs",)]


@pytest.mark.parametrize("verdicts", [[ALLOW, BLOCK], [BLOCK, ALLOW], []])
def test_conflicting_rules_block_and_empty_rules_use_classifier(spark, verdicts):
    pages = create_small_dataframe(spark, [("http://a.com/",)], "url string")
    rules = [Rule(verdict, "a.com", "/") for verdict in verdicts]
    assert classify_urls(pages, rules, BLOCK_ALL_CLASSIFIER).first().verdict == BLOCK


def test_classifier_generalizes_to_held_out_urls(spark):
    rng = random.Random(0)

    def make_example(n):
        host, path = (rng.choice(corpora.WORDS) for _ in range(2))
        return [
            (f"http://{host}casino.example/{path}", BLOCK),
            (f"http://{host}.example/{path}-pills/{n}", BLOCK),
            (f"http://{host}.example/casino-{path}", ALLOW),
            (f"http://{host}.example/{path}/{n}?pills", ALLOW),
        ][n % 4]

    edge_cases = [
        (None, BLOCK),
        ("http://a/", None),
        ("http://a/", "unsure"),
        ("", ALLOW),
        ("", BLOCK),
    ]
    model = fit_url_classifier(
        create_small_dataframe(
            spark, [*map(make_example, range(400)), *edge_cases], LABELLED_URL_SCHEMA
        )
    )
    held_out = list(map(make_example, range(400, 600)))
    classified = classify_urls(
        create_small_dataframe(spark, held_out, LABELLED_URL_SCHEMA), [], model
    )
    assert classified.select("url", "verdict").collect() == held_out


@pytest.mark.parametrize("rows", [[], [("http://a.com/", BLOCK)]])
def test_allows_all_urls_when_training_data_lacks_a_class(spark, rows):
    labelled = create_small_dataframe(spark, rows, LABELLED_URL_SCHEMA)
    classified = classify_urls(labelled, [], fit_url_classifier(labelled))
    assert classified.select("verdict", "block_score").collect() == [
        (ALLOW, 0.0)
    ] * len(rows)


def test_url_query_classifies_every_page_in_jvm_without_shuffle(
    spark, medium_shop, plan_of
):
    classified = queries.url_verdicts(spark, medium_shop)
    assert not re.search("Python|Arrow|Pandas|Exchange|html", plan_of(classified))
    rows = classified.collect()
    assert len(rows) == read_table(spark, medium_shop, "pages").count()
    assert all((row.block_score >= 0.5) == (row.verdict == BLOCK) for row in rows)
