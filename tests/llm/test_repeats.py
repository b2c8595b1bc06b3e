import hashlib
import os
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.arrays import flatten_bytes
from casemart.llm.repeats import kept_bytes, kept_text, mark_repeats
from casemart.llm.run_index import RunLengthIndex
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    read_input_rows,
    get_segments_outside_spans,
    generate_text,
    find_repeated_spans,
)
from tests.support import get_data_dir, sort_rows

PASSAGES = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def build_index(passages: list[bytes]) -> RunLengthIndex:
    return RunLengthIndex(*flatten_bytes(pa.array(passages, pa.binary())))


@given(PASSAGES)
@settings(deadline=None)
def test_runs_decode_to_burrows_wheeler_transform(passages):
    index = build_index(passages)
    text = index.text.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        text[start - 1] for start in suffix_array
    ]
    assert index.last_samples.tolist() == [
        suffix_array[end - 1] for end in np.cumsum(index.run_lengths)
    ]


@given(PASSAGES)
@settings(deadline=None)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(passages):
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage))
    ]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for j, other in enumerate(suffixes)
                if j != i
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_index(passages).matching_statistics().tolist() == expected


def test_duplicate_passages_add_at_most_two_runs():
    passage = generate_text(1, 300).encode()
    assert (
        len(build_index([passage] * 50).run_lengths)
        <= len(build_index([passage]).run_lengths) + 2
    )


def make_edge_case_rows() -> list[tuple]:
    shared_passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 199,
        "x" * 199,
        "y" * 200,
        "z" * 201,
        "ab" * 150_000,
        base_text,
    ]
    texts += [
        "q" * 100 + "r" * 100,
        "q" * 100,
        "r" * 100,
        "é" + shared_passage + "é",
        "ũ" + shared_passage + "è",
    ]
    texts += [
        f"{generate_text(n, n)} {shared_passage} {generate_text(100 + n, 30)}"
        for n in range(10, 160)
    ]
    texts += [replace_random_words(base_text, n, n) for n in range(1, 8)] + [
        generate_text(3, 50)
    ] * 140
    texts += [
        generate_text(4, 50) + generate_text(5, 60_000) + generate_text(4, 50),
        generate_text(5, 60_000)[100_000:300_000],
    ]
    return [
        *enumerate(texts),
        *[(-1, generate_text(6, 50))] * 2,
        (-1, generate_text(7, 50)),
        (None, shared_passage),
        (None, generate_text(8, 50)),
    ]


@pytest.mark.parametrize("max_shard_bytes", [2 << 20, 2000], ids=["indexed", "crowded"])
def test_spans_match_sliding_window_reference(spark, as_if_large, max_shard_bytes):
    rows = make_edge_case_rows()
    conflicting_columns_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["spans", "start", "bytes", "shard"], F.lit("own"))
    )
    marked_df = mark_repeats(conflicting_columns_df, max_shard_bytes=max_shard_bytes)
    assert sorted(marked_df.columns) == sorted(conflicting_columns_df.columns)

    actual = marked_df.select(
        "doc_id", "spans", kept_bytes(), kept_text(), "start"
    ).collect()
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([text for _, text in rows], 200), strict=True
    ):
        retained_segments = get_segments_outside_spans(text, spans)
        decoded_text = text and "".join(
            segment.decode(errors="ignore") for segment in retained_segments
        )
        expected.append(
            (doc_id, spans, b"".join(retained_segments), decoded_text, "own")
        )
    assert sort_rows(
        (row[0], [*map(tuple, row[1])], *row[2:]) for row in actual
    ) == sort_rows(expected)


def test_windows_from_oversized_shards_are_not_broadcast(spark, capsys):
    rows = list(enumerate([generate_text(n, 200) for n in range(20)] * 2))
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        mark_repeats(create_documents_df(spark, rows), max_shard_bytes=1)
    for call in parquet_spy.call_args_list:
        call.args[0]._df.explain("formatted")
    plans = capsys.readouterr().out
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput (.*)", plans)
    assert "fingerprints" in plans and broadcast_inputs
    assert not [
        columns
        for columns in broadcast_inputs
        if "passage#" in columns and "high#" in columns
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(create_documents_df(spark, [])).collect() == []


def test_query_matches_sliding_window_reference(spark):
    rows = read_input_rows("documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([text for _, text in rows], 200), strict=True
    ):
        num_bytes = len((text or "").encode())
        retained_bytes = b"".join(get_segments_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sort_rows(
        queries.remove_repeats(spark, get_data_dir("sf0.01")).collect()
    ) == sort_rows(expected)
