"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemart.runtime import create_local_df
from tests.support import get_data_dir


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, some of them non-ASCII. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = f"edit{seed}x{idx}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def read_input_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def get_shingles(text: str | None, width: int = 5) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similarity_components(
    texts: Sequence[str | None], width: int = 5, threshold_percent: int = 75
) -> list[int]:
    """Label each text with the lowest index in its Jaccard similarity component, comparing all pairs that share a shingle."""
    shingle_sets, inverted_index, labels = (
        [get_shingles(text, width) for text in texts],
        defaultdict(list),
        list(range(len(texts))),
    )
    for idx, shingles in enumerate(shingle_sets):
        for other_idx, overlap in Counter(
            other_idx for shingle in shingles for other_idx in inverted_index[shingle]
        ).items():
            if labels[idx] != labels[
                other_idx
            ] and 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_idx]) - overlap
            ):
                low, high = sorted((labels[idx], labels[other_idx]))
                labels = [low if label == high else label for label in labels]
        for shingle in shingles:
            inverted_index[shingle].append(idx)
    return labels


def find_repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[list[tuple[int, int]]]:
    """Return the repeated byte spans of each text by counting every sliding window of ``width`` bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + width])
        for data in encoded
        for i in range(len(data) - width + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[hash(data[i : i + width])] > 1:
                mask[i : i + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def get_segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [
        data[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
