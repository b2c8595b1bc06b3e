import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casemart.runtime import create_local_df
from casemart.search import meetings
from casemart.search.meanings import distinct_words


@pytest.mark.parametrize("common_words, pairs_per_task", [(1_024, 10**6), (5, 3_000)])
def test_packed_cooccurrence_counts_match_brute_force(
    spark, monkeypatch, as_if_large, common_words, pairs_per_task
):
    monkeypatch.setattr(meetings, "COMMON_WORDS", common_words)
    monkeypatch.setattr(meetings, "PAIRS_PER_TASK", pairs_per_task)
    # Generate synthetic documents on nine topics, with overlapping vocabularies between neighboring topics.
    rng, window_size = random.Random(1), 6
    documents = [
        [[f"w{n % 9 * 4 + rng.randrange(9)}" for _ in range(4)] for _ in range(n % 5)]
        for n in range(400)
    ]
    texts = [". ".join(map(" ".join, sentences)).upper() for sentences in documents] + [
        None,
        "?!",
    ]
    df = create_local_df(spark, zip(texts), "text string")
    doc_freq_df = (
        df.select(F.explode(distinct_words("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    term_hashes = dict(doc_freq_df.select("term", F.xxhash64("term")).collect())

    expected, expected_totals = Counter(), Counter()
    for sentences in documents:
        first_sentence = {
            term_hashes[word]: i
            for i, words in reversed([*enumerate(sentences)])
            for word in words
        }
        sorted_terms = sorted(
            first_sentence, key=lambda term: (first_sentence[term], term)
        )
        for position, term in enumerate(sorted_terms, 1):
            for context_term in sorted_terms[position : position + window_size]:
                if first_sentence[term] != first_sentence[context_term]:
                    expected[min(term, context_term), max(term, context_term)] += 1
                    expected_totals.update([term, context_term])

    pairs_df, totals_df = meetings.count_cooccurrences(
        df, "text", doc_freq_df, window_size, doubt=1.5, min_lift=2
    )
    actual = [((min(a, b), max(a, b)), count) for a, b, count in pairs_df.collect()]
    baseline_counts = {
        (a, b): expected_totals[a] * expected_totals[b] / expected_totals.total()
        for a, b in expected
    }
    high_lift_pairs = {
        pair
        for pair, count in expected.items()
        if count - 1.5 * count**0.5 > 2 * baseline_counts[pair]
    }
    assert sorted(map(tuple, totals_df.collect())) == sorted(expected_totals.items())
    assert all(expected[pair] == count for pair, count in actual) and len(
        dict(actual)
    ) == len(actual) < len(expected)
    assert high_lift_pairs and high_lift_pairs <= dict(actual).keys()
