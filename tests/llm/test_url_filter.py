import re

import pytest
from pyspark.sql import functions as F

from casemart.llm.bloom import BlockedBloomFilter
from casemart.llm.url_filter import Rule, classify_urls
from casemart.runtime import create_local_df
from tests.support import sort_rows, collect_sorted_rows

RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "com", "/de/"),
]

# Synthetic test URLs.
BLOCKLIST_URLS = [
    "http://bad.net/a?x=1&y=2",
    "http://bad.net/a?y=2&x=1",
    "https://bad.org/a",
    None,
    "no scheme",
]
CASES = [
    (
        "HTTPS://user@WWW.Bad.net.:443//a/?y=2&utm_id=7&x=1#top",
        "user@www.bad.net.:443",
        "//a/",
        None,
        "block",
    ),
    ("http://bad.net/A?x=1&y=2", "bad.net", "/A", None, "allow"),
    ("http://bad.org/a", "bad.org", "/a", "org/", "allow"),
    (
        "http://m.Example.org/es/1?q=://z",
        "m.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://myexample.org/es/1", "myexample.org", "/es/1", "org/", "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://É.org#/es/", "É.org", "", None, "allow"),
    (
        "http://a.com/de/" + "x/" * 100_000,
        "a.com",
        "/de/" + "x/" * 100_000,
        "com/de/",
        "block",
    ),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_urls_df(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def create_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).withColumn(
        "url", F.format_string("http://example.net/%d", "id")
    )


def test_rules_take_precedence_over_blocklist(spark, as_if_large):
    pages_df = create_urls_df(spark, [case[0] for case in CASES]).withColumns(
        dict.fromkeys(["host", "listed"], F.lit(1))
    )
    classified_df = classify_urls(
        pages_df, create_urls_df(spark, BLOCKLIST_URLS), RULES
    )
    assert collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BlockedBloomFilter(
        create_numbered_urls_df(spark, 10_000), ["url"]
    ).probe(create_numbered_urls_df(spark, 60_000), "possible")
    hits_by_membership = dict(
        probed_df.where("possible").groupBy(F.col("id") < 10_000).count().collect()
    )
    assert hits_by_membership[True] == 10_000 and hits_by_membership[False] < 150


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    classified_df = classify_urls(
        create_numbered_urls_df(spark, 3000),
        create_numbered_urls_df(spark, 0, 3000, 3),
        bits_per_key=1,
    )
    assert {
        page.id for page in classified_df.where("verdict = 'block'").collect()
    } == set(range(0, 3000, 3))


@pytest.mark.parametrize(
    ("pages", "listed"),
    [([], BLOCKLIST_URLS), (BLOCKLIST_URLS, [])],
    ids=["no pages", "no list"],
)
def test_empty_tables(spark, pages, listed):
    assert collect_sorted_rows(
        classify_urls(create_urls_df(spark, pages), create_urls_df(spark, listed)),
        "verdict",
    ) == [("allow",)] * len(pages)
