import json
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casemart.llm import queries, tokens
from casemart.llm.bin_evolution import Island
from casemart.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from casemart.llm.tokens import DEFAULT_TOKENIZER, ID_TYPE, Encoder
from casemart.runtime import create_local_df
from tests.llm.support import create_documents_df, read_input_rows, generate_text
from tests.support import get_data_dir, sort_rows, collect_sorted_rows

TOKENIZER_DEFINITION = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
    encoding="utf-8"
)
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)
FRAGMENTS = [
    *" \n\t\r.,'!<|_1éíÀ×中\xa0\x85 　\x1c",
    "  ",
    "the",
    "s",
    "ll",
    "A",
    "...",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 300)
    monkeypatch.setattr(tokens, "_CALL_BYTES", 500)
    encoder = Encoder(TOKENIZER_DEFINITION)
    for text in [
        generate_text(1, 900),
        "",
        "x" * 2000,
        f"{generate_text(2, 900)} 12 中",
        generate_text(1, 900),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == TOKENIZER.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("token", "merges", "options"),
    [("qÀ", ["q À"], {}), ("Ġzzq", [], {"ignore_merges": True})],
    ids=["fence", "whole"],
)
def test_encodes_words_separately_when_separator_would_change_token_ids(
    token, merges, options
):
    # Add a synthetic token to the vocabulary.
    definition = json.loads(TOKENIZER.to_str()) | {"added_tokens": []}
    definition["model"] |= options | {
        "merges": [merge.split() for merge in merges] + definition["model"]["merges"]
    }
    definition["model"]["vocab"][token] = len(definition["model"]["vocab"])
    expected = (
        Tokenizer.from_str(json.dumps(definition))
        .encode("a zzq b", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(json.dumps(definition)).encode(pa.array(["a zzq b"]))[0].tolist()
        == expected
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(definition)
        .encode("One, two.\nThree", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(definition).encode(pa.array(["One, two.\nThree"]))[0].tolist()
        == expected
    )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
@settings(deadline=None)
def test_genetic_operators_produce_valid_packings(sizes, seed):
    island = Island(np.array(sizes), 20, np.random.default_rng(seed))
    population = island.founders(3)
    one_item_per_bin = np.arange(len(sizes))
    offspring = [
        island.crossover(one_item_per_bin, population[-1]),
        island.mutate(population[0]),
        *island.evolve(population, 3, 10),
    ]
    for packing in population + offspring:
        bin_loads = np.bincount(packing, sizes)
        assert 0 < bin_loads.min() <= bin_loads.max() <= 20


def test_crossover_preserves_full_donor_bin():
    island = Island(np.array([5, 4, 3, 2, 6]), 10, np.random.default_rng(0))
    child = island.crossover(host=np.arange(5), donor=np.array([0, 1, 0, 0, 2]))
    assert child[0] == child[2] == child[3]


def test_evolution_improves_on_best_fit_decreasing():
    rng = np.random.default_rng(1)
    large_sizes = rng.integers(380, 490, 60)
    small_sizes = rng.integers(251, 258, 60)
    island = Island(
        np.concatenate([large_sizes, small_sizes, 1000 - large_sizes - small_sizes]),
        1000,
        rng,
    )
    (best_fit,) = island.founders(1)
    assert (
        island.cost(island.evolve([best_fit], 8, 1000)[0])[0] < island.cost(best_fit)[0]
    )


def compute_expected_chunks(rows: list[tuple], max_tokens: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_idx, stop in enumerate(
            range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)
        ):
            start = max(0, stop - max_tokens)
            chunks.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    stop - start,
                    zlib.crc32(np.array(ids[start:stop], ID_TYPE)),
                )
            )
    return sort_rows(chunks)


def collect_and_validate_sequences(
    packed_rows: list[Row], max_tokens: int
) -> dict[int, list[Row]]:
    sequences = defaultdict(list)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.length <= max_tokens
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_edge_case_documents_round_trip(spark, as_if_large):
    texts = [
        None,
        "",
        " a" * 62,
        " a" * 63,
        " a" * 64,
        generate_text(1, 3000),
        *(generate_text(n, n % 19) for n in range(200)),
    ]
    rows = [*enumerate(texts), (-1, "twice"), (-1, "twice"), (None, "no id")]
    chunks_df = chunk_documents(
        create_documents_df(spark, rows).withColumn("length", F.lit("own")), 64, 0
    )
    conflicting_columns_df = chunks_df.withColumns(
        dict.fromkeys(["offset", "shard", "lot"], F.lit("own"))
    )
    packed_df = pack_pieces(
        conflicting_columns_df, 64, EvolutionConfig(shard_size=150, generations=5)
    )

    packed_rows = packed_df.collect()
    assert sort_rows(
        (*chunk[:4], zlib.crc32(chunk.ids)) for chunk in packed_rows
    ) == compute_expected_chunks(rows, 64)
    expected = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in collect_and_validate_sequences(
            packed_rows, 64
        ).items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = create_local_df(
        spark,
        [(n, 0, 25 + n * n % 26) for n in range(300)],
        "doc_id bigint, piece int, length bigint",
    )
    config = EvolutionConfig(shard_size=200, epochs=2, generations=10)
    assert collect_sorted_rows(
        pack_pieces(chunks_df, 100, config)
    ) == collect_sorted_rows(pack_pieces(chunks_df.repartition(3), 100, config))


def test_duplicate_doc_ids_do_not_cause_shard_skew(spark):
    rows = [(None if n % 3 else n, 0, 25 + n % 26) for n in range(900)]
    chunks_df = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    config = EvolutionConfig(shard_size=100, islands=2, epochs=1, generations=2)
    packed_rows = pack_pieces(chunks_df, 100, config).collect()
    assert sort_rows(chunk[:3] for chunk in packed_rows) == sort_rows(
        rows
    ) and collect_and_validate_sequences(packed_rows, 100)
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in packed_rows).values()) <= 200
    )
    assert collect_sorted_rows(
        pack_pieces(chunks_df.repartition(3), 100, config)
    ) == sort_rows(packed_rows)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            chunk_documents(create_documents_df(spark, []), 64, 0), 64
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_minimal_padding(spark):
    packed_rows = queries.pack_sequences(spark, get_data_dir("sf0.01")).collect()
    assert sort_rows(chunk[:5] for chunk in packed_rows) == compute_expected_chunks(
        read_input_rows("documents", "doc_id", "text"), 2048
    )
    assert (
        len(collect_and_validate_sequences(packed_rows, 2048))
        <= 1.005 * sum(chunk.length for chunk in packed_rows) / 2048 + 1
    )
