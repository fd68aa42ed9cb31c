import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from celltrail.llm.queries import URL_RULES, read_table, classify_page_urls
from celltrail.llm.url_filter import UrlFilter
from tests.llm.corpus import (
    SYLLABLES,
    to_sorted_tuples,
    clashing_columns_preserved,
    physical_plan,
    table,
    with_clashing_columns,
)

BLOCKED_WORDS = "casino poker jackpot pills tracker spam warez".split()

# Synthetic URLs with their expected host, path and matching rule
CASES = [
    (None, "", "", None),
    ("example.org/es/", "", "", None),
    ("http://", "", "", None),
    (
        "HTTP://WWW.Example.ORG/es/1?x=/y#z",
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
    ("http://example.org?/es/", "example.org", "", None),
    ("http://org/", "org", "/", "org/"),
    ("http://borg/", "borg", "/", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("a/b?c://É.example.com/fr/\n://x#/de/", "É.example.com", "/fr/\n://x", "com/fr/"),
    ("http://casino.example.com/fr/", "casino.example.com", "/fr/", "com/fr/"),
    (
        "http://example.com/de/" + "x" * 100_000,
        "example.com",
        "/de/" + "x" * 100_000,
        "com/de/",
    ),
]


def generate_labelled_urls(spark, seed: int, count: int):
    """Generate synthetic URLs, labelled as blocked if the host or path contains a blocked word."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(3)]
        if blocked := i % 3 == 0:
            words[rng.randrange(3)] = rng.choice(BLOCKED_WORDS)
        rows.append(("https://{}-{}.example.net/{}/{}".format(*words, i), blocked))
    return table(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def trained(spark) -> UrlFilter:
    # The model must still work in a session that has collected Observation metrics.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return UrlFilter.fit(generate_labelled_urls(spark, seed=0, count=300))


def test_longest_matching_rule_takes_precedence(spark, trained):
    pages_df = with_clashing_columns(
        table(spark, [case[:1] for case in CASES] * 2, "url string"), "HOST", "verdict"
    )
    rows = trained.judge(pages_df, URL_RULES).collect()
    assert to_sorted_tuples(
        (row.url, row.host, row.path, row.rule) for row in rows
    ) == to_sorted_tuples(CASES * 2)
    verdicts = {rule.name: rule.verdict for rule in URL_RULES} | {None: "allow"}
    assert all(
        row.verdict == verdicts[row.rule] for row in rows
    ) and clashing_columns_preserved(rows)


def test_model_classifies_unseen_urls(spark, trained):
    classified_df = trained.judge(generate_labelled_urls(spark, seed=1, count=600))
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 600


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [
        ([], "allow"),
        (
            [("http://a.example/", True), (None, False), ("http://b.example/", None)],
            "block",
        ),
    ],
)
def test_fewer_than_two_classes_give_constant_prediction(spark, examples, verdict):
    url_filter = UrlFilter.fit(table(spark, examples, "url string, blocked boolean"))
    assert (
        url_filter.judge(table(spark, [("http://c.example/",)], "url string"))
        .first()
        .verdict
        == verdict
    )


def test_query_classifies_all_pages_in_single_scan(spark, sample, trained):
    pages_df = read_table(spark, sample.folder, "pages")
    result_df = classify_page_urls(
        pages_df, generate_labelled_urls(spark, seed=0, count=30)
    )
    assert result_df.filter("verdict in ('allow', 'block')").count() == pages_df.count()
    assert not any(
        term in physical_plan(result_df) for term in ("Exchange", "Python", "html")
    )
    assert trained.judge(pages_df.limit(0)).collect() == []
