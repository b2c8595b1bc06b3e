"""Tokenization, sentence splitting, lexicon-based sentiment and extractive summaries, all linear in text length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = r"[\p{L}\p{N}]"

# A sentence is delimited by . ! ? or a newline, includes its closing punctuation, and contains a letter or number.
SENTENCE_PATTERN = (
    rf"(?<![^.!?\n])[^.!?\n\p{{L}}\p{{N}}]*+{WORD_CHARACTER}[^.!?\n]*+[.!?]*+"
)

# A word's weight changes sign if one of these appears in the preceding NEGATION_WINDOW tokens.
NEGATORS = ("no", "not", "never", "without")
NEGATION_WINDOW = 3

# A summed weight s is normalized to s / sqrt(s * s + SENTIMENT_DAMPING), following Hutto and Gilbert (ICWSM 2014).
SENTIMENT_DAMPING = 15


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression wherever an array lambda references it, which would tokenize a text once
    per token.
    """
    return F.transform(F.array(value), body)[0]


def tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and tokenize it into maximal runs of Unicode letters and numbers. Null returns null."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHARACTER}+"), 0)


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of ``array``."""
    return F.when(F.size(array) > 0, F.sequence(F.lit(0), F.size(array) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def is_negated(words: Column, position: Column) -> Column:
    """Return whether a negator appears in the negation window before ``words[position]``, ignoring punctuation."""
    checks = [
        F.get(words, position - distance).isin(*NEGATORS)
        for distance in range(1, NEGATION_WINDOW + 1)
    ]
    return F.coalesce(reduce(or_, checks), F.lit(False))


def lexicon_totals(text: Column | str, weights: Mapping[str, float]) -> Column:
    """Return ``struct<weight, matched_tokens>``: the negation-aware total weight and count of lexicon matches."""
    terms_by_weight = defaultdict(list)
    for term, weight in weights.items():
        terms_by_weight[float(weight)].append(F.lit(term))
    lexicon_terms = [term for terms in terms_by_weight.values() for term in terms]

    def get_weight(word: Column) -> Column:
        # One hash lookup per distinct weight; a map literal would require a linear scan.
        return F.coalesce(
            *[
                F.when(word.isin(terms), weight)
                for weight, terms in terms_by_weight.items()
            ],
            F.lit(0.0),
        )

    def compute_totals(words: Column) -> Column:
        def add_weight(acc: Column, i: Column) -> Column:
            return acc + get_weight(F.get(words, i)) * F.when(
                is_negated(words, i), -1
            ).otherwise(1)

        match_indices = F.filter(
            array_indices(words), lambda i: F.get(words, i).isin(lexicon_terms)
        )
        totals = let(
            match_indices,
            lambda indices: F.struct(
                F.aggregate(indices, F.lit(0.0), add_weight).alias("weight"),
                F.size(indices).cast("bigint").alias("matched_tokens"),
            ),
        )
        return F.when(words.isNotNull(), totals)

    return let(tokens(text), compute_totals)


def normalize_sentiment(weight: Column) -> Column:
    """Normalize a summed weight to the open interval (-1, 1)."""
    return weight / F.sqrt(weight * weight + SENTIMENT_DAMPING)


def count_sentences(text: Column | str) -> Column:
    """Count the sentences in ``text``, including duplicates."""
    return F.regexp_count(text, F.lit(SENTENCE_PATTERN))


def first_and_last_sentences(text: Column | str) -> Column:
    """Return the first and last sentences, trimmed and joined by a space, or all sentences if fewer than two.

    Findings open with the patient, condition and treatment and close with the ruling, so these two sentences
    summarize the case and its outcome.
    """
    # A single match captures both sentences. Newline is a safe delimiter because sentences never contain one.
    sentences = F.split(
        F.regexp_replace(
            text,
            rf"(?s)\A(?:.*?({SENTENCE_PATTERN})(?:.*({SENTENCE_PATTERN}))?)?.*",
            "$1\n$2",
        ),
        "\n",
    )
    return F.trim(
        F.array_join(F.transform(sentences, lambda sentence: F.trim(sentence)), " ")
    )


def summarize_text(text: Column) -> Column:
    """Return the two-sentence summary, or the original text in the rare case that the summary is longer."""
    summary = first_and_last_sentences(text)
    return let(
        summary,
        lambda candidate: F.when(
            F.length(candidate) <= F.length(text), candidate
        ).otherwise(text),
    )
