import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from casemart.batches import tokenize_batch
from casemart.functions.text import tokens
from casemart.operators.enrichment import (
    BatchModel,
    TextModel,
    WordList,
    enrich_missing,
)
from casemart.plans import bronze
from casemart.runtime import create_local_df
from tests import odd_tables
from tests.support import make_reviews, collect_sorted_rows


def texts(spark, *findings):
    return create_local_df(spark, enumerate(findings), "row_id bigint, findings string")


def test_negation_applies_once_within_three_token_window(spark, word_list):
    raw_scores = {
        "EFFECTIVE, effective": 6,
        "not a b effective": -3,
        "not a b c effective": 3,
        "No. Not\neffective": -3,
        "never never": 0,
        "ineffective effectively": 0,
        "náuseas plain": -1,
        "": 0,
    }
    actual = dict(
        collect_sorted_rows(
            word_list.score(texts(spark, *raw_scores, None)), "findings", "sentiment"
        )
    )
    assert actual == pytest.approx(
        {text: s / math.sqrt(s * s + 15) for text, s in raw_scores.items()}
        | {None: None}
    )


def test_enrichment_does_not_truncate_long_text(spark, word_list):
    long_text = "It began. " + "Nothing changed. " * 100_000 + "It was effective."
    ((sentiment, summary),) = collect_sorted_rows(
        word_list(texts(spark, long_text)), "sentiment", "summary"
    )
    assert sentiment > 0 and summary == "It began. It was effective."


def test_joined_lexicon_scores_match_inlined_lexicon(spark, word_list, as_if_large):
    df = texts(spark, *odd_tables.PHRASES * 2, *odd_tables.TEXTS)
    columns = ("row_id", "sentiment", "matched_tokens")
    joined_df = WordList(word_list.lexicon, max_inline_terms=2).score(df)
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        word_list.score(df), *columns
    )


def test_summary_is_never_longer_than_input(spark, word_list):
    expected = {
        " One.  ... Two?! Three": "One. Three",
        "One\nTwo": "One Two",
        "A.B.": "A.B.",
        "...": "",
        None: None,
    }
    assert (
        dict(
            collect_sorted_rows(
                word_list(texts(spark, *expected)), "findings", "summary"
            )
        )
        == expected
    )


def test_arrow_tokenizer_matches_sql_tokenizer(spark):
    df = texts(
        spark,
        *odd_tables.PHRASES,
        *odd_tables.TEXTS,
        " İstanbul ΟΔΟΣ áb ½ x_y z\x00w ",
    )
    table = df.select(
        F.lower("findings").alias("text"), tokens("findings").alias("tokens")
    ).toArrow()
    vocabulary, row_indices, token_ids = tokenize_batch(table["text"].combine_chunks())
    expected = [
        (i, token)
        for i, row_tokens in enumerate(table["tokens"].to_pylist())
        for token in row_tokens or []
    ]
    assert (
        list(zip(row_indices, vocabulary.take(token_ids).to_pylist(), strict=True))
        == expected
    )


def test_enrich_missing_only_updates_rows_with_null_sentiment(spark, word_list):
    df = create_local_df(
        spark,
        [
            (0, "Plain.", 0.5, None),
            (1, "Plain.", None, "stale"),
            (2, None, None, "stale"),
        ],
        "row_id bigint, findings string, sentiment double, summary string",
    )
    enriched_df = enrich_missing(df, word_list)
    assert collect_sorted_rows(enriched_df, "row_id", "sentiment", "summary") == [
        (0, 0.5, None),
        (1, 0.0, "Plain."),
        (2, None, None),
    ]


def test_text_model_deduplicates_inputs_and_isolates_failures(spark, tmp_path):
    def predict(text: str) -> tuple:
        (tmp_path / uuid.uuid4().hex).write_text(text)
        return {"fine": (0.5, "ok"), "nan": (math.nan, "x"), "no summary": (0.0, None)}[
            text
        ]

    enriched_df = TextModel(predict)(
        texts(spark, *["fine"] * 50, "raises", "nan", "no summary", None)
    )
    assert enriched_df.count() == 54
    assert set(
        collect_sorted_rows(enriched_df, "findings", "status", "sentiment", "summary")
    ) == {
        ("fine", "ok", 0.5, "ok"),
        ("raises", "failed", None, None),
        ("nan", "failed", None, None),
        ("no summary", "failed", None, None),
        (None, "no_text", None, None),
    }
    assert sorted(call_log.read_text() for call_log in tmp_path.iterdir()) == [
        "fine",
        "nan",
        "no summary",
        "raises",
    ]


def test_batch_model_initializes_once_per_worker_and_isolates_failures(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.shuffle.partitions", "40")

    def predict_batch(model_id: str, batch: list[str]) -> list[tuple]:
        if "bad" in batch:
            raise ValueError
        return [(len(batch), f"{os.getpid()} {model_id}") for _ in batch]

    enriched_df = BatchModel(predict_batch, lambda: uuid.uuid4().hex, batch_size=8)(
        texts(spark, "bad", *map(str, range(999)))
    )
    rows = enriched_df.collect()
    assert [row.findings for row in rows if row.status != "ok"] == ["bad"]
    assert max(row.sentiment or 0 for row in rows) == 8
    model_instances = {row.summary for row in rows if row.summary}
    assert (
        len(model_instances)
        == len({summary.split()[0] for summary in model_instances})
        < 40
    )


def test_enrich_pending_retries_only_failed_rows(spark, warehouse):
    first_model = TextModel(lambda text: ({"easy": 0.25}[text], "first"))
    bronze.append_rows(
        warehouse,
        make_reviews(spark, {"findings": "easy"}, {"findings": None}),
        0,
        first_model,
    )
    bronze.append_rows(
        warehouse,
        make_reviews(spark, {"findings": "easy"}, {"findings": "hard"}),
        1,
        first_model,
    )

    second_model = TextModel(lambda text: (1.0, "second"))
    assert bronze.enrich_pending(warehouse, second_model) == [1]
    assert bronze.enrich_pending(warehouse, second_model) == []
    assert collect_sorted_rows(warehouse.raw.read_part(1), "findings", "summary") == [
        ("easy", "first"),
        ("hard", "second"),
    ]
