"""Render conversations for training, once from each participant's perspective."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import blocks, lengths_to_offsets, ranges
from casemart.llm.bloom import bloom_filter_join
from casemart.llm.prefix_sums import prefix_sums
from casemart.llm.tokens import BLOCK_BYTES, Encoder, broadcast_tokenizer
from casemart.operators.lookup import lookup_join
from casemart.runtime import materialize

# ChatML message delimiters.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNNAMED = "system", "unknown"

# Per-turn overhead, in characters, added when sizing a part. This also bounds the number of turns per part.
_TURN_WEIGHT = 500


def rotate_perspectives(turns: DataFrame, max_part_chars: int = 1_000_000) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    Every role except ``system`` is a participant. In a participant's view, their own turns become assistant messages,
    other participants' turns become named user messages, and system turns keep their role. Returns ``conv_id``,
    ``perspective``, ``part``, ``messages`` (``turn``, ``role``, ``name``, ``content``), the ChatML ``text`` and
    ``spans``. Each span holds the ``start`` and ``stop`` character offsets of a training target: the content of an
    assistant message plus its end delimiter.

    A conversation longer than about ``max_part_chars`` is split into parts at turn boundaries, so it does not have to
    fit in one task. Concatenating the texts in ascending ``part`` order gives the full view.

    Turns are sorted by ``turn`` (nulls first), then by role and text. Duplicate rows count once. A null role becomes
    the participant ``unknown``, null text becomes an empty string, and all null ids form one conversation.
    Conversations with only system turns produce no view. ChatML delimiters in the text are escaped, and whitespace
    and delimiter characters in names are replaced with underscores.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.coalesce(
            F.make_valid_utf8(F.col("role").cast("string")), F.lit(UNNAMED)
        ).alias("speaker"),
        F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
            "said"
        ),
    ).withColumn("weight", F.length("said") + _TURN_WEIGHT)
    totals = turns.groupBy("conversation").agg(F.sum("weight").alias("total"))
    long_conversations = materialize(totals.filter(F.col("total") > max_part_chars))

    if long_conversations.isEmpty():
        return _render_views(_build_full_views(turns))
    turns = bloom_filter_join(turns, long_conversations, ["conversation"], "left")
    chunked_views = _build_chunked_views(
        turns.filter("total IS NOT NULL"), max_part_chars
    )
    return _render_views(
        _build_full_views(turns.filter("total IS NULL")).unionByName(chunked_views)
    )


def with_token_masks(views: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``input_ids`` (the tokenized ``text``) and a ``loss_mask`` that is true for tokens inside ``spans``.

    The text is split at span boundaries before tokenizing, so no token straddles a prompt and a response.
    """
    views = views.drop("input_ids", "loss_mask")
    tokenizer_broadcast = broadcast_tokenizer(views.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in blocks(batches, "text", BLOCK_BYTES // 2):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            segments, segment_counts = [], []
            for text, spans in zip(
                block["text"].to_pylist(), block["spans"].to_pylist(), strict=True
            ):
                boundaries = [
                    0,
                    *(span[field] for span in spans for field in ("start", "stop")),
                    len(text),
                ]
                segments += [text[start:stop] for start, stop in pairwise(boundaries)]
                segment_counts.append(len(boundaries) - 1)
            ids, offsets = encoder.encode(pa.array(segments, pa.string()))
            mask = np.repeat(
                ranges(0, np.array(segment_counts)) % 2 == 1, np.diff(offsets)
            )
            offsets = offsets[lengths_to_offsets(np.array(segment_counts))]
            with_ids = block.append_column(
                "input_ids", pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            )
            yield with_ids.append_column(
                "loss_mask", pa.ListArray.from_arrays(offsets, mask)
            )

    new_columns = {
        "input_ids": F.lit(None).cast("array<int>"),
        "loss_mask": F.lit(None).cast("array<boolean>"),
    }
    return views.mapInArrow(encode, views.withColumns(new_columns).schema)


def _parts(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "speaker", "said")))
    return turns.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _build_full_views(turns: DataFrame) -> DataFrame:
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return _parts(turns.withColumn("part", F.lit(0).cast("bigint"))).withColumn(
        "perspective", F.explode(participants)
    )


def _build_chunked_views(turns: DataFrame, max_part_chars: int) -> DataFrame:
    with_offsets = prefix_sums(
        turns.distinct(),
        "conversation",
        ["turn", "speaker", "said"],
        "weight",
        "before",
    )
    parts = _parts(
        with_offsets.withColumn("part", F.floor(F.col("before") / max_part_chars))
    )
    speakers = turns.filter(F.col("speaker") != SYSTEM).select(
        "conversation", F.col("speaker").alias("perspective")
    )
    return lookup_join(
        parts, materialize(speakers.distinct()), ["conversation"], spread_by="part"
    )


def _render_views(views: DataFrame) -> DataFrame:
    messages = F.transform("turns", _rotate_turn).alias("messages")
    rotated = views.select("conversation.conv_id", "perspective", "part", messages)
    rendered = F.transform(
        "messages",
        lambda msg: F.concat(_format_header(msg), msg["content"], F.lit(END + "\n")),
    )
    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    initial_state = F.struct(F.lit(0).alias("size"), empty_spans.alias("spans"))
    spans = F.aggregate("messages", initial_state, _add_span, lambda acc: acc["spans"])
    return rotated.withColumns({"text": F.array_join(rendered, ""), "spans": spans})


def _rotate_turn(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", F.regexp_replace(speaker, r"[\s<|>]", "_"))
    content = F.replace(turn["said"], F.lit("<|im_"), F.lit("<| im_"))
    return F.struct(
        turn["turn"].alias("turn"),
        role.alias("role"),
        name.alias("name"),
        content.alias("content"),
    )


def _format_header(message: Column) -> Column:
    return F.concat(
        F.lit(START),
        F.concat_ws(" name=", message["role"], message["name"]),
        F.lit("\n"),
    )


def _add_span(before: Column, message: Column) -> Column:
    start = before["size"] + F.length(_format_header(message))
    stop = start + F.length(message["content"]) + len(END)
    extended_spans = F.array_append(
        before["spans"], F.struct(start.alias("start"), stop.alias("stop"))
    )
    spans = F.when(message["role"] == "assistant", extended_spans).otherwise(
        before["spans"]
    )
    return F.struct((stop + 1).alias("size"), spans.alias("spans"))
