"""Exact substring deduplication of a corpus, using one run-length index per shard.

A *window* is a substring of the minimum match length. An index of the whole corpus would not fit in one task, and
streaming every text against every shard would be quadratic, so windows are sharded by content:

1. A window's *anchor* is the minimum hash of its shorter substrings (winnowing: Schleimer, Wilkerson and Aiken,
   2003). Identical windows have the same anchor, and adjacent windows usually share one.
2. An anchor that occurs once cannot belong to a duplicate window. Other anchors are routed to the shard of their
   first occurrence, so duplicates are co-located with the original as whole passages.
3. Each shard builds a run-length index of its passages and marks matches that are at least one window long.
4. An anchor whose text exceeds the shard size limit is *hot* (the ``crowded`` column). Its distinct passages are spread
   over many shards, and window fingerprints determine which passages must be co-located to find every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.hashing import DIGEST_COLUMNS, digest
from casemart.functions.text import let
from casemart.llm import arrays
from casemart.llm.bloom import bloom_filter_join
from casemart.llm.run_index import RunLengthIndex
from casemart.operators.lookup import lookup_join
from casemart.runtime import fits_broadcast, materialize, repartition_if_small

# Rows are keyed by id and text hash, so ids may be null or duplicated.
_KEY_COLUMNS = ["_repeats_id", "_repeats_text"]
_KEY_SCHEMA = "_repeats_id bigint, _repeats_text int"

# Bytes hashed per chunk, sized to fit the CPU cache. Longer texts are split into overlapping chunks.
_HASHED_BYTES = 1 << 17

# Document offsets map to shards in blocks of this size, for anchors with at most this many occurrences.
# Each more frequent anchor gets its own shard.
_HOME_BYTES = 2048
_MAX_HOME_OCCURRENCES = 128

# Small shards share an index of about this size.
_INDEXED_BYTES = 1 << 17


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the duplicate search, for windows of ``width`` bytes."""

    width: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the start offset, window count and anchor occurrences of each run of windows sharing an anchor."""
        anchor_bytes = max(1, self.width * 2 // 5)
        for block, data, row_ids, starts, positions in self._windows(batches):
            hashes = _substring_hashes(data, anchor_bytes, seed=1)
            anchors = _sliding_minimum(hashes, self.width - anchor_bytes + 1)[positions]
            run_starts, window_counts = arrays.runs(anchors, row_ids)
            # If the anchor slides out of the window but the next window has the same anchor, that is a new occurrence.
            ends_occurrence = hashes[positions] == anchors
            ends_occurrence[run_starts + window_counts - 1] = True
            yield _with_columns(
                block.select(_KEY_COLUMNS).take(row_ids[run_starts]),
                anchor=anchors[run_starts].view(np.int64),
                start=starts[run_starts].astype(np.int32),
                windows=window_counts.astype(np.int32),
                occurrences=np.add.reduceat(
                    ends_occurrence, run_starts, dtype=np.int32
                ),
            )

    def fingerprints(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a 96-bit fingerprint for every window."""
        for block, data, row_ids, _, positions in self._windows(batches):
            yield _with_columns(
                block.select(["passage", "copies"]).take(row_ids),
                high=_substring_hashes(data, self.width, seed=2)[positions].view(
                    np.int64
                ),
                low=_substring_hashes(data, self.width, seed=3)[positions].astype(
                    np.int32
                ),
            )

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract each document's ``wanted`` window runs, merging adjacent runs routed to the same shard."""
        for block in arrays.blocks(batches, "bytes", 8 * _HASHED_BYTES):
            starts, window_counts, shard_ids = (
                field.to_numpy() for field in pc.list_flatten(block["wanted"]).flatten()
            )
            row_ids = arrays.lengths_to_segment_ids(
                pc.list_value_length(block["wanted"]).to_numpy()
            )
            run_starts = arrays.run_starts(
                row_ids,
                shard_ids,
                starts - arrays.lengths_to_offsets(window_counts)[:-1],
            )
            data, offsets = arrays.flatten_bytes(block["bytes"])
            byte_starts = offsets[row_ids[run_starts]] + starts[run_starts]
            byte_stops = (
                byte_starts
                + np.add.reduceat(window_counts, run_starts)
                + self.width
                - 1
            )
            passage_bytes = pa.array(
                [
                    data[start:stop].tobytes()
                    for start, stop in zip(byte_starts, byte_stops, strict=True)
                ],
                pa.binary(),
            )
            yield _with_columns(
                block.select(_KEY_COLUMNS).take(row_ids[run_starts]),
                shard=shard_ids[run_starts],
                start=starts[run_starts],
                bytes=passage_bytes,
            )

    def matches(
        self, batches: Iterator[pa.RecordBatch], pooled_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans within each shard. Shards share an index until it reaches ``pooled_bytes``."""
        buffer, buffered_bytes = [], 0
        for shard in arrays.groups(batches, "shard"):
            buffer.append(shard)
            if (
                buffered_bytes := buffered_bytes + shard["bytes"].nbytes
            ) >= pooled_bytes:
                yield self._long_matches(pa.concat_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield self._long_matches(pa.concat_batches(buffer))

    def _long_matches(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_bytes(passages["bytes"])
        positions = np.flatnonzero(
            RunLengthIndex(data, offsets).matching_statistics() >= self.width
        )
        row_ids = arrays.lengths_to_segment_ids(
            np.diff(np.searchsorted(positions, offsets))
        )
        run_starts, window_counts = arrays.runs(
            positions - np.arange(len(positions)), row_ids
        )
        starts = (passages["start"].to_numpy() - offsets[:-1])[
            row_ids[run_starts]
        ] + positions[run_starts]
        stops = starts + window_counts + self.width - 1
        keys = passages.drop_columns(["shard", "start", "bytes"]).take(
            row_ids[run_starts]
        )
        return _with_columns(
            keys, start=starts.astype(np.int32), stop=stops.astype(np.int32)
        )

    def _windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield a row block, a bounded byte chunk, and each window's row index and offsets in the row and chunk."""
        for block in arrays.blocks(batches, "bytes", _HASHED_BYTES // 2):
            data, offsets = arrays.flatten_bytes(block["bytes"])
            for chunk_start in range(0, len(data), _HASHED_BYTES):
                first_positions = np.maximum(offsets[:-1], chunk_start)
                counts = np.maximum(
                    np.minimum(
                        offsets[1:] - self.width + 1, chunk_start + _HASHED_BYTES
                    )
                    - first_positions,
                    0,
                )
                if counts.any():
                    positions = arrays.ranges(first_positions - chunk_start, counts)
                    row_ids = arrays.lengths_to_segment_ids(counts)
                    starts = positions + np.repeat(chunk_start - offsets[:-1], counts)
                    yield block, data[
                        chunk_start : chunk_start + _HASHED_BYTES + self.width - 1
                    ], row_ids, starts, positions


def mark_repeats(
    documents: DataFrame, min_bytes: int = 200, max_shard_bytes: int = 2 << 20
) -> DataFrame:
    """Add a ``spans`` column of duplicated UTF-8 byte ranges to ``documents`` (``doc_id``, ``text``).

    A byte is duplicated if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere, in the same
    document or another. Overlapping occurrences count, and matches never cross documents. ``spans`` holds the ``start``
    and ``stop`` of each maximal run of such bytes, in order, and replaces any existing column of that name.

    All rows and columns are preserved. Null, empty and short texts have no spans. Duplicate rows match each other,
    and ids may be null. An anchor with over ``max_shard_bytes`` of text is treated as hot; results are unaffected.
    """
    search = _RepeatSearch(min_bytes)
    key_exprs = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")),
        F.hash("text"),
    ]
    keyed = documents.withColumns(dict(zip(_KEY_COLUMNS, key_exprs, strict=True)))
    texts = keyed.select(*_KEY_COLUMNS, arrays.encode_utf8("text").alias("bytes"))

    routes = materialize(_route_candidate_windows(texts, search, max_shard_bytes))
    matches = _find_indexed_matches(
        _extract_passages(texts, routes.filter("NOT crowded"), search),
        _KEY_COLUMNS,
        search,
        _INDEXED_BYTES,
    )
    if not (hot_routes := routes.filter("crowded")).isEmpty():
        matches = matches.unionByName(
            _find_hot_anchor_matches(
                _extract_passages(texts, hot_routes, search), search
            )
        )

    marked = bloom_filter_join(
        keyed, materialize(_merge_spans(matches, _KEY_COLUMNS)), _KEY_COLUMNS, "left"
    )
    return marked.withColumn("spans", F.coalesce("spans", F.array())).drop(
        *_KEY_COLUMNS
    )


def kept_bytes() -> Column:
    """Return the bytes of ``text`` outside the ``spans`` from :func:`mark_repeats`. Spans may split a character."""
    return F.array_join(_kept_parts(), "").cast("binary")


def kept_text() -> Column:
    """Return ``text`` with its ``spans`` removed, along with any partial characters left at their boundaries."""
    replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
    valid_parts = F.transform(
        _kept_parts(), lambda part: F.btrim(F.make_valid_utf8(part), replacement_char)
    )
    return F.when(F.size("spans") > 0, F.array_join(valid_parts, "")).otherwise(
        F.col("text")
    )


def _kept_parts() -> Column:
    def slice_between_spans(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), "spans.stop")
        stops = F.concat("spans.start", F.array(F.length(data)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    return let(arrays.encode_utf8("text"), slice_between_spans)


def _route_candidate_windows(
    texts: DataFrame, search: _RepeatSearch, max_shard_bytes: int
) -> DataFrame:
    """Collect window runs with a repeated anchor into ``wanted``, grouped by document and ``crowded`` flag."""
    schema = f"{_KEY_SCHEMA}, anchor bigint, start int, windows int, occurrences int"
    anchors = materialize(
        repartition_if_small(texts, *_KEY_COLUMNS).mapInArrow(search.anchors, schema)
    )
    # Order by document first, so all anchors of a duplicated passage resolve to the same first occurrence.
    block_id = F.shiftleft(F.xxhash64(*_KEY_COLUMNS), 20) + F.floor(
        F.col("start") / _HOME_BYTES
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum(F.col("windows") + search.width).alias("bytes"),
        F.min(block_id).alias("home"),
    )
    shard = F.when(
        F.col("occurrences") <= _MAX_HOME_OCCURRENCES, F.col("home")
    ).otherwise(F.col("anchor"))
    repeated_anchors = anchor_stats.filter("occurrences > 1").select(
        "anchor",
        shard.alias("shard"),
        (F.col("bytes") > max_shard_bytes).alias("crowded"),
    )
    # Both sides are materialized, so adaptive query execution can split a hot anchor's skewed partition.
    routed = anchors.join(materialize(repeated_anchors), "anchor")
    candidate_runs = F.sort_array(F.collect_set(F.struct("start", "windows", "shard")))
    return routed.groupBy(*_KEY_COLUMNS, "crowded").agg(candidate_runs.alias("wanted"))


def _extract_passages(
    texts: DataFrame, routes: DataFrame, search: _RepeatSearch
) -> DataFrame:
    candidates = bloom_filter_join(texts, routes.drop("crowded"), _KEY_COLUMNS, "inner")
    return candidates.mapInArrow(
        search.passages, f"{_KEY_SCHEMA}, shard bigint, start int, bytes binary"
    )


def _find_indexed_matches(
    passages: DataFrame,
    key_columns: list[str],
    search: _RepeatSearch,
    pooled_bytes: int,
) -> DataFrame:
    sorted_passages = (
        passages.select(*key_columns, "shard", "start", "bytes")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    schema = f"{passages.select(*key_columns).schema.toDDL()}, start int, stop int"
    return sorted_passages.mapInArrow(
        partial(search.matches, pooled_bytes=pooled_bytes), schema
    )


def _find_hot_anchor_matches(passages: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Index each distinct passage with one matching passage per repeated window, then join the spans to all copies."""
    distinct_passages = passages.groupBy("bytes").agg(F.count("*").alias("copies"))
    distinct_passages = materialize(
        distinct_passages.withColumn("passage", F.monotonically_increasing_id())
    )
    windows = distinct_passages.mapInArrow(
        search.fingerprints, "passage bigint, copies bigint, high bigint, low int"
    )
    window_stats = windows.groupBy("high", "low").agg(
        F.sum("copies").alias("total"),
        F.min("passage").alias("first"),
        F.max("passage").alias("last"),
    )
    window_stats = materialize(window_stats.filter("total > 1"))
    # Spark estimates the windows (one row per byte) as smaller than their compressed passages and would broadcast them.
    repeated_windows = windows.join(
        window_stats.hint("broadcast" if fits_broadcast(window_stats) else "merge"),
        ["high", "low"],
    )

    shard_count = (
        1 + distinct_passages.agg(F.sum(F.length("bytes"))).first()[0] // _INDEXED_BYTES
    )
    shard = F.pmod(F.xxhash64("passage"), F.lit(shard_count)).alias("shard")
    matching_passage = F.when(
        F.col("passage") == F.col("first"), F.col("last")
    ).otherwise(F.col("first"))
    assignments = repeated_windows.select(
        shard, F.explode(F.array("passage", matching_passage)).alias("member")
    ).distinct()
    shard_passages = materialize(assignments.toDF("shard", "passage")).join(
        distinct_passages.hint("merge"), "passage"
    )
    # Add duplicated passages twice. A matching passage may be in several shards, so shards must not share an index.
    starts = F.explode(
        F.array_repeat(F.lit(0), F.least("copies", F.lit(2)).cast("int"))
    ).alias("start")
    matches = _find_indexed_matches(
        shard_passages.select("*", starts, *digest("bytes")),
        DIGEST_COLUMNS,
        search,
        pooled_bytes=0,
    )
    spans = _merge_spans(matches, DIGEST_COLUMNS)

    occurrences = passages.select(
        *_KEY_COLUMNS, F.col("start").alias("base"), *digest("bytes")
    )
    relative_spans = lookup_join(
        occurrences, materialize(spans), DIGEST_COLUMNS, spread_by=_KEY_COLUMNS[0]
    ).select(*_KEY_COLUMNS, "base", F.inline("spans"))
    return relative_spans.selectExpr(
        *_KEY_COLUMNS, "base + start AS start", "base + stop AS stop"
    )


def _merge_spans(matches: DataFrame, key_columns: list[str]) -> DataFrame:
    """Merge spans per key: sort starts and stops separately, and split wherever a stop precedes the next start."""
    sorted_bounds = [
        F.sort_array(F.collect_list(end)).alias(f"{end}s") for end in ("start", "stop")
    ]
    starts = "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true))"
    stops = "filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true))"
    spans = f"zip_with({starts}, {stops}, (start, stop) -> named_struct('start', start, 'stop', stop)) AS spans"
    return (
        matches.select(*key_columns, "start", "stop")
        .distinct()
        .groupBy(*key_columns)
        .agg(*sorted_bounds)
        .selectExpr(*key_columns, spans)
    )


def _with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``length``, at most doubling it each time."""
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step


def _substring_hashes(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    constants = arrays.mix64(
        np.arange(seed << 16, (seed << 16) + 320, dtype=np.uint64)
    ) | np.uint64(1)
    hashes = constants[data]
    for step, factor in zip(_doubling_steps(length), constants[256:]):
        mixed = hashes[:-step] * factor
        mixed ^= mixed >> 29
        mixed += hashes[step:]
        hashes = mixed
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values
