"""Allow or block pages by URL, using a small set of manual rules and a block list of any size.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.bloom import bloom_filter_join
from casemart.llm.urls import canonical_url, extract_host, extract_path
from casemart.runtime import materialize


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Iterable[Rule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Return ``pages`` with a ``verdict`` for each ``url`` and the columns that explain it.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its
    canonical URL matches that of a ``url`` in ``block_list``. A blocked Bloom filter built from the list rules out
    nearly all unlisted pages map-side, so only candidate matches are shuffled into an exact hash join.

    Adds or replaces ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` (nullable) and ``verdict``. All rows
    are preserved, including duplicates. A URL that is null or has no ``://`` has an empty host and path, is never
    listed and is allowed. Nulls and duplicates in the block list are ignored, and an empty list blocks nothing.
    """
    canonical = canonical_url(F.col("url"))
    listed_urls = (
        block_list.select(canonical.alias("canonical_url"))
        .distinct()
        .dropna()
        .withColumn("listed", F.lit(True))
    )
    keyed_df = pages.withColumn("canonical_url", canonical)
    joined_df = bloom_filter_join(
        keyed_df,
        materialize(listed_urls).hint("shuffle_hash"),
        ["canonical_url"],
        "left",
        bits_per_key,
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    fallback_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return joined_df.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    ).withColumns(
        {
            "listed": F.col("listed").isNotNull(),
            "rule": F.coalesce(
                *(F.when(_matches_rule(rule), rule.name) for rule in sorted_rules),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                fallback_verdict,
            ),
        }
    )


def _matches_rule(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)
