from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

import corpus_pipeline
from casemart.llm.language import identify_languages
from casemart.llm.language_model import LanguageModel
from casemart.runtime import create_local_df
from tests.llm.support import replace_random_words, generate_text
from tests.support import get_data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_stage_outputs(
    spark, documents_df: DataFrame, output_dir
) -> list[list[Row]]:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == create_local_df(spark, [], SCHEMA).dtypes
        conflicting_columns_df = documents_df.withColumns(
            dict.fromkeys(["accepted", "spans", "size", "piece"], F.lit("own"))
        )
        stage(spark, conflicting_columns_df, str(output_dir)).write.parquet(
            str(output_dir / name)
        )
        documents_df = spark.read.parquet(str(output_dir / name))
        outputs.append(documents_df.collect())
    return outputs


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    passage = generate_text(100, 60)
    texts = {n: generate_text(n, 200) for n in range(30)} | {
        None: generate_text(30, 200)
    }
    texts |= {
        40: None,
        41: "",
        42: "12 34 !?",
        50: texts[0],
        51: replace_random_words(texts[1], 1, 2),
    }
    texts |= {
        60: f"{generate_text(60, 99)}[{passage}]",
        61: f"({passage}){generate_text(61, 99)}",
        62: passage,
    }
    sources = {n: None if n and n % 2 else "a" for n in texts}
    rows = [
        (n, text, None if n == 3 else "xx", sources[n], len(text or ""))
        for n, text in texts.items()
    ]
    filtered, deduplicated, cleaned, mixed, packed = collect_stage_outputs(
        spark, create_local_df(spark, [*rows, rows[2]], SCHEMA), tmp_path
    )

    assert {row.doc_id for row in filtered} == texts.keys() - {40, 41, 42} and {
        row.lang for row in filtered
    } == {"xx"}
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        texts.keys() - {40, 41, 42, 50, 51}
    )
    expected = {n: texts[n] for n in [*range(30), None]} | {
        60: f"{generate_text(60, 99)}[]",
        61: f"(){generate_text(61, 99)}",
    }
    assert {row.doc_id: row.text for row in cleaned} == expected and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) <= set(cleaned)
        and 2 <= source_counts["a"] / source_counts[None] <= 3
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_keeps_all_texts_with_letters_when_input_is_unlabeled(spark):
    documents_df = create_local_df(
        spark, [(1, "words", None, None, None), (2, "12", None, None, None)], SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, documents_df, ""
        ).collect()
    ] == [1]


def test_keeps_short_text_with_moderate_language_confidence(spark):
    # Synthetic texts in two languages with one shared word. The shortest is just that word, so its source breaks the tie.
    texts = (
        [("the hotel was clean", "en")] * 12
        + [("das hotel war sauber", "de")] * 4
        + [("hotel", None)]
    )
    documents_df = create_local_df(
        spark,
        [(n, text, lang, "a", len(text)) for n, (text, lang) in enumerate(texts)],
        SCHEMA,
    )
    predictions_df = identify_languages(
        documents_df, LanguageModel.fit(documents_df), F.col("text"), F.col("source")
    )
    short_text_row = predictions_df.filter("text = 'hotel'").first()
    assert short_text_row.accepted and short_text_row.confidence < 0.9
    actual = {
        row.doc_id: row.lang
        for row in corpus_pipeline.keep_known_languages(
            spark, documents_df, ""
        ).collect()
    }
    assert actual == {n: lang or "en" for n, (_, lang) in enumerate(texts)}


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert (
        collect_stage_outputs(spark, create_local_df(spark, [], SCHEMA), tmp_path)
        == [[]] * 5
    )


def test_pipeline_packs_sample_documents_with_minimal_padding(spark):
    packed_df = corpus_pipeline.run(spark, get_data_dir("sf0.001"))
    sequence_lengths = [
        length for _, length in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) >= 0.97 * 2048 * len(
        sequence_lengths
    )
