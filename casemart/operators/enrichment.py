"""Enrich free text with ``sentiment`` and ``summary`` columns.

An *enricher* takes a DataFrame and the name of its text column and adds both columns, null for null text. Loads
accept any enricher: :class:`WordList` needs only a table of weighted terms, and :class:`BatchModel` wraps
a user-supplied model. A null sentiment marks a row as pending enrichment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import (
    summarize_text,
    normalize_sentiment,
    is_negated,
    let,
    tokens,
    lexicon_totals,
)
from casemart.operators.lookup import lookup_join
from casemart.runtime import collect_at_most, materialize, repartition_if_small

Enricher = Callable[[DataFrame, str], DataFrame]


class WordList:
    """Scores sentiment with a lexicon of ``term`` and ``weight``, and adds an extractive summary.

    A lexicon of at most ``max_inline_terms`` is inlined into the expression, so scoring needs no shuffle and
    works on streams. A larger one is joined to the tokens instead, with the same result.
    """

    def __init__(self, lexicon: DataFrame, max_inline_terms: int = 10_000):
        self.lexicon = lexicon.select("term", "weight")
        self.max_inline_terms = max_inline_terms

    def __call__(self, df: DataFrame, text: str = "findings") -> DataFrame:
        return (
            self.score(df, text)
            .drop("matched_tokens")
            .withColumn("summary", summarize_text(F.col(text)))
        )

    def score(self, df: DataFrame, text: str = "findings") -> DataFrame:
        """Add ``sentiment``, between -1 and 1, and ``matched_tokens``, the number of tokens found in the lexicon."""
        if self._inline_totals is None:
            totals_df = apply_per_distinct_text(df, text, self._joined_totals)
        else:
            totals_df = df.withColumn("_text", F.col(text)).withColumn(
                "_totals", self._inline_totals
            )
        return totals_df.withColumns(
            {
                "sentiment": normalize_sentiment(F.col("_totals.weight")),
                "matched_tokens": F.col("_totals.matched_tokens"),
            }
        ).drop("_text", "_totals")

    @cached_property
    def _inline_totals(self) -> Column | None:
        entries = collect_at_most(self.lexicon, self.max_inline_terms)
        return None if entries is None else lexicon_totals("_text", dict(entries))

    def _joined_totals(self, texts: DataFrame) -> DataFrame:
        def flag_negations(words: Column) -> Column:
            return F.transform(
                words,
                lambda word, i: F.struct(
                    word.alias("term"), is_negated(words, i).alias("negated")
                ),
            )

        tokens_df = texts.select(
            "_digest", F.inline_outer(let(tokens("_text"), flag_negations))
        )
        weighted_df = lookup_join(
            tokens_df, self.lexicon, ["term"], "left", spread_by="_digest"
        )
        weight = F.sum(
            F.when(F.col("negated"), -F.col("weight")).otherwise(F.col("weight"))
        ).cast("double")
        totals = F.struct(
            F.coalesce(weight, F.lit(0.0)).alias("weight"),
            F.count("weight").alias("matched_tokens"),
        )
        return weighted_df.groupBy("_digest").agg(totals.alias("_totals"))


class BatchModel:
    """Enriches texts by running batch inference with an expensive model.

    ``set_up()`` loads the model once per Python worker per run. ``model(loaded, texts)`` then returns a
    ``(sentiment, summary)`` for each of up to ``batch_size`` texts. Both must be picklable. The model receives only
    distinct, non-null, untruncated texts.

    A failed batch is bisected until the failing texts are isolated, so other texts are unaffected. Besides the two
    enrichment columns, rows get a ``status``: ``ok``, ``no_text``, or ``failed`` together with the ``error``. A failure
    leaves the sentiment null, so a later run retries the text. An error in ``set_up`` fails the job.
    """

    def __init__(
        self,
        model: Callable[[Any, list[str]], Sequence[tuple[float, str]]],
        set_up: Callable[[], Any] | None = None,
        batch_size: int = 32,
    ):
        if batch_size < 1:
            raise ValueError("The batch size must be at least 1.")
        self.model = model
        self.set_up = set_up
        self.batch_size = batch_size

    def __call__(self, df: DataFrame, text: str = "findings") -> DataFrame:
        status = (
            F.when(F.col(text).isNull(), "no_text")
            .when(F.col("error").isNull(), "ok")
            .otherwise("failed")
        )
        enriched_df = apply_per_distinct_text(
            df.drop("sentiment", "summary", "error"), text, self._ask
        )
        return enriched_df.withColumn("status", status)

    def _ask(self, texts: DataFrame) -> DataFrame:
        model = self.model
        set_up = self.set_up
        batch_size = self.batch_size
        # Python workers reuse their copy of a broadcast value across tasks, so it can cache the loaded model.
        worker_state = texts.sparkSession.sparkContext.broadcast({})

        def predict(text_batch: Sequence[str]) -> list[dict]:
            state = worker_state.value
            if not state:
                state["loaded"] = set_up() if set_up else None
            try:
                results = zip(
                    text_batch, model(state["loaded"], list(text_batch)), strict=True
                )
                return [_validate_model_output(*result) for _, result in results]
            except Exception as error:
                if not (mid := len(text_batch) // 2):
                    return [{"error": ascii(error)}]
            return predict(text_batch[:mid]) + predict(text_batch[mid:])

        def predict_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "sentiment": pa.float64(),
                    "summary": pa.string(),
                    "error": pa.string(),
                }
            )
            for batch in batches:
                results = [
                    row
                    for chunk in batched(batch["_text"].to_pylist(), batch_size)
                    for row in predict(chunk)
                ]
                yield pa.RecordBatch.from_pylist(results, schema).append_column(
                    "_digest", batch["_digest"]
                )

        return texts.mapInArrow(
            predict_partition,
            "sentiment double, summary string, error string, _digest binary",
        )


class TextModel(BatchModel):
    """A :class:`BatchModel` wrapping a ``text -> (sentiment, summary)`` function, called once per distinct text."""

    def __init__(self, model: Callable[[str], tuple[float, str]]):
        super().__init__(lambda _, texts: [model(text) for text in texts], batch_size=1)


def _validate_model_output(sentiment: float, summary: str) -> dict:
    if not math.isfinite(sentiment) or not isinstance(summary, str):
        raise ValueError("the model must return a finite number and a text")
    return {"sentiment": float(sentiment), "summary": summary.encode()}


def apply_per_distinct_text(
    df: DataFrame, text: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the distinct non-null texts and join the results back. ``df`` must have a ``row_id``.

    ``transform`` takes ``_digest`` and ``_text`` and returns ``_digest`` plus its result columns. The results are
    materialized before the join, so neither a second action nor a lost executor recomputes finished work.
    """
    keyed_df = df.withColumn("_digest", F.unhex(F.sha2(text, 256)))
    texts = (
        keyed_df.filter(F.col(text).isNotNull())
        .select("_digest", F.col(text).alias("_text"))
        .distinct()
    )
    return lookup_join(
        keyed_df,
        materialize(transform(repartition_if_small(texts, "_digest"))),
        ["_digest"],
        "left",
    ).drop("_digest")


def ensure_enrichment_columns(df: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``summary`` as null columns if they are missing from ``df``."""
    types = {"sentiment": "double", "summary": "string"}
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in types.items()
            if name not in df.columns
        }
    )


def enrich_missing(
    df: DataFrame, enricher: Enricher, text: str = "findings"
) -> DataFrame:
    """Recompute both enrichment columns where ``sentiment`` is null. Other rows are skipped and left unchanged."""
    if "sentiment" not in df.columns:
        return enricher(df, text).select(
            *df.drop("summary").columns, "sentiment", "summary"
        )
    pending = F.col("_kept.sentiment").isNull()
    masked_df = df.withColumn("_kept", F.struct("sentiment", "summary")).withColumn(
        "_pending_text", F.when(pending, F.col(text))
    )
    merged = {
        name: F.when(pending, F.col(name)).otherwise(F.col(f"_kept.{name}"))
        for name in ("sentiment", "summary")
    }
    return enricher(masked_df, "_pending_text").withColumns(merged).select(*df.columns)
