from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.jaccard_join import (
    TaskSizes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from casemart.llm.shingles import Similarity
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    read_input_rows,
    generate_text,
    get_shingles,
    find_similarity_components,
)
from tests.support import get_data_dir, sort_rows, collect_sorted_rows


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    labels = find_similarity_components([text for _, text in rows])
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return sort_rows(
        (i, len(get_shingles(text)), min(ids_by_label[n], default=None))
        for (i, text), n in zip(rows, labels)
    )


@given(
    st.lists(
        st.text("aAbÉé\0 \t\n\r\x0b\x1c\xa0", max_size=50), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    shingles, sizes = Similarity(width).sets(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    hashed_sets = [
        set(part.tolist()) for part in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    exact_sets = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == [*map(len, exact_sets)]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_shared_signatures_exceed_slack_at_similarity_threshold(percent):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 30)] * 30 + [*range(30, 600)]:
        symmetric_diff_size = overlap * 100 // percent - overlap
        features = rng.integers(1, 2**64, overlap + symmetric_diff_size, np.uint64)
        num_left_only = rng.integers(symmetric_diff_size + 1)
        sets = [features[: overlap + num_left_only], features[num_left_only:]]
        is_candidate_pair = False
        for _, rows, signatures, slack in similarity.signatures(
            np.concatenate(sets), np.array([*map(len, sets)])
        ):
            is_candidate_pair |= (
                len(set(signatures[rows == 0]) & set(signatures[rows == 1]))
                > slack.max()
            )
        assert is_candidate_pair


@given(
    st.lists(
        st.lists(st.sampled_from("abcdefg"), min_size=1, max_size=9).map(" ".join),
        min_size=1,
        max_size=12,
    )
)
@settings(deadline=None)
def test_links_form_spanning_forest_of_similarity_components(texts):
    edges = Similarity(1).links(
        pa.array(texts).cast(pa.binary()), np.arange(len(texts))
    )
    labels = find_similarity_components(texts, 1)
    assert all(labels[a] == labels[b] for a, b in edges)
    assert len({b for _, b in edges}) == len(edges) == len(texts) - len(set(labels))


def make_edge_case_rows() -> list[tuple]:
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    words = generate_text(3, 400).split()
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 50,
        "a a a a a",
    ]
    texts += [" ".join(words[:size]) for size in (7, 8, 78, 104, 305, 400)]
    texts += [" ".join(words[start : start + 100]) for start in range(100, 300, 10)]
    texts += [replace_random_words(base_text, n, 1 + n % 5) for n in range(150)] + [
        base_text
    ] * 40
    texts += [f"{boilerplate} {generate_text(n, n // 10)}" for n in range(100, 400, 5)]
    texts += [
        generate_text(4, 40_000),
        replace_random_words(generate_text(4, 40_000), 1, 500),
    ]
    return [
        *enumerate(texts),
        *[(-1, generate_text(5, 20))] * 2,
        (-1, generate_text(6, 20)),
        (None, base_text),
        (None, generate_text(7, 20)),
    ]


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), TaskSizes(5000, 32, 4000)], ids=["whole", "divided"]
)
def test_groups_match_all_pairs_reference(spark, as_if_large, sizes):
    rows = make_edge_case_rows()
    conflicting_columns_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["node", "label", "component_id"], F.lit(1))
    )
    assert collect_sorted_rows(
        near_duplicate_groups(conflicting_columns_df, sizes=sizes)
    ) == compute_expected_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    base_text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [
        (2, replace_random_words(base_text, 1, 1)),
        (3, other_text),
        (5, generate_text(3, 9)),
        (6, None),
        (6, None),
        (7, ""),
    ]
    duplicate_rows = [
        (5, base_text),
        (None, base_text),
        (3, other_text),
        (4, other_text),
    ]
    documents_df = create_documents_df(
        spark, duplicate_rows + expected_rows
    ).withColumn("label", F.lit("own"))
    assert collect_sorted_rows(drop_near_duplicates(documents_df)) == sort_rows(
        (*row, "own") for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_all_pairs_reference(spark):
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, get_data_dir("sf0.01"))
    )
    assert actual == compute_expected_groups(
        read_input_rows("documents", "doc_id", "text")
    )
