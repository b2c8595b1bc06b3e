"""Per-language text likelihoods from a naive Bayes model over the byte trigrams of words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.batches import to_list_array, sum_over_batches
from casemart.llm.arrays import flatten_bytes, sum_segments, slices_by_size
from casemart.runtime import collect_at_most

# Language code for "undetermined", modelled as a uniform distribution over trigrams.
UNKNOWN_LANGUAGE = "und"

MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_BLOCK_BYTES = 1 << 18

# Each byte appears in three trigrams, so log likelihoods are divided by three to avoid overcounting.
_OVERLAP = 3

# Minimum probability mass reserved for trigrams unseen in training, such as those in names, codes and quotations.
_MIN_NOVELTY = 0.01

_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 0x7F or chr(b) in string.ascii_letters else _SPACE for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams for each of ``languages``, with :data:`UNKNOWN_LANGUAGE` last."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, examples_per_language: int = 2000
    ) -> LanguageModel:
        """Train on the full ``text`` of about ``examples_per_language`` rows per ``lang``, sampled by hash.

        Rows with a null in either column are ignored. With no training examples, the model contains only
        :data:`UNKNOWN_LANGUAGE`.
        """
        labelled_df = labelled_df.select(
            F.col("lang").cast("string"), _sanitize_utf8(F.col("text")).alias("text")
        )
        labelled_df = labelled_df.filter(
            (F.col("lang") != UNKNOWN_LANGUAGE) & (F.col("text") != "")
        )
        label_counts = collect_at_most(
            labelled_df.groupBy("lang").count(), MAX_LANGUAGES
        )
        if label_counts is None:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        label_counts = dict(sorted(label_counts))
        num_buckets = 1 << _BUCKET_BITS

        def count_trigrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for row_slice in slices_by_size(batch["text"], _BLOCK_BYTES):
                trigrams, offsets = _hash_trigrams(batch["text"][row_slice])
                label_offsets = np.repeat(
                    batch["number"][row_slice].to_numpy() * num_buckets,
                    np.diff(offsets),
                )
                np.add.at(acc.reshape(-1), label_offsets + trigrams, 1.0)

        trigram_counts = np.zeros((len(label_counts) + 1, num_buckets))
        if label_counts:
            label_index = (
                F.array_position(F.lit(list(label_counts)), F.col("lang")).cast("int")
                - 1
            )
            is_sampled = (
                F.pmod(
                    F.xxhash64("text"), F.lit(list(label_counts.values()))[label_index]
                )
                < examples_per_language
            )
            training_df = (
                labelled_df.filter(is_sampled)
                .select(label_index.alias("number"), "text")
                .distinct()
            )
            trigram_counts = sum_over_batches(
                training_df, trigram_counts.shape, count_trigrams
            )

        # Witten-Bell smoothing: the probability of an unseen trigram grows with the number of distinct trigrams seen.
        totals = trigram_counts.sum(axis=1, keepdims=True)
        num_distinct = np.count_nonzero(trigram_counts, axis=1, keepdims=True)
        unseen_mass = np.maximum(
            (num_distinct + 1) / (totals + num_distinct + 1), _MIN_NOVELTY
        )
        return cls(
            [*label_counts, UNKNOWN_LANGUAGE],
            np.log(
                (1 - unseen_mass) * trigram_counts / np.maximum(totals, 1)
                + unseen_mass / num_buckets
            ),
        )

    def likelihoods(self, text: Column) -> Column:
        """Return per-language likelihoods of the full ``text``, normalized to sum to 1. Null if it has no letters."""
        log_probs = self.log_probabilities

        @F.arrow_udf("array<double>")
        def text_likelihoods(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(log_probs)))
            has_letters = np.zeros(len(texts), bool)
            for row_slice in slices_by_size(texts, _BLOCK_BYTES):
                trigrams, offsets = _hash_trigrams(texts[row_slice])
                scores[row_slice] = (
                    np.column_stack(
                        [sum_segments(log_p[trigrams], offsets) for log_p in log_probs]
                    )
                    / _OVERLAP
                )
                has_letters[row_slice] = np.diff(offsets) > 0
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            probabilities = to_list_array(
                exp_scores / exp_scores.sum(axis=1, keepdims=True)
            )
            return pc.if_else(
                has_letters, probabilities, pa.scalar(None, probabilities.type)
            )

        return text_likelihoods(_sanitize_utf8(text))


def _sanitize_utf8(text: Column) -> Column:
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash buckets of the trigrams centred on each letter byte, and the per-text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padded = np.insert(_LETTERS_ONLY[data], offsets, _SPACE).astype(np.uint32)
    positions = np.flatnonzero(padded[1:-1] != _SPACE)
    packed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[positions]
    buckets = (packed * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )
