"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Identical texts map to one *node*, identified by a hash, so exact duplicates are never compared.
2. Each node gets PartEnum signatures; similar sets are guaranteed to share several. Signatures are counted in buckets,
   and each node keeps only its rarest ones. For most nodes these are all unique, so the node is pruned.
3. Nodes that keep the same signature form a candidate *group*. Signatures with the same minimum node id share a group,
   so two near-duplicates are compared once rather than once per signature.
4. Each node is compared within one of its groups. This connects nearly every cluster of duplicates.
5. In groups that still span several connected components, nodes are compared across components in tiles of bounded
   size. No edge between components is missed, and candidate pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.bloom import bloom_filter_join
from casemart.llm.shingles import Similarity
from casemart.operators.components import connected_components
from casemart.operators.lookup import lookup_join
from casemart.runtime import materialize, repartition_if_small

# Bytes of text that a task converts to shingles at a time.
_BLOCK_BYTES = 2 << 20

# A signature is treated as hot if it occurs this often in a sample. The most frequent are broadcast, at 16 bytes each.
_HOT_SAMPLE_THRESHOLD = 16
_MAX_HOT_SIGNATURES = 1 << 20


@dataclass(frozen=True)
class TaskSizes:
    """Limits on how much data a task holds at a time. They affect partitioning only, never the result."""

    bucket_signatures: int = 1 << 20
    hot_holders: int = 1 << 17
    block_shingles: int = 1 << 19


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with too few words for a full shingle
    yields a single shingle of all its words. ``component_id`` is the minimum id in the connected component of similar
    texts. Texts and shingles are compared by 64-bit hash; barring collisions, the result is exact.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows match each other and are
    all returned. Null ids are ignored when choosing ``component_id``, which is null only if every id in the component
    is null.
    """
    labelled = _label_components(documents, similarity, sizes)
    components = labelled.filter("n_shingles > 0").groupBy("label")
    min_ids = components.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    ).filter("rows > 1")
    joined = lookup_join(
        labelled,
        materialize(min_ids.drop("rows")),
        ["label"],
        "left",
        spread_by="doc_id",
    )
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Deduplicate ``documents`` by :func:`near_duplicate_groups`, keeping the row with the smallest id (nulls last).

    All columns are preserved, and rows without words are always kept. Identical rows are reduced to one. Only the
    texts of documents that have a duplicate are shuffled.
    """
    labelled = _label_components(documents, similarity, sizes).filter("n_shingles > 0")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "node")
    representatives = labelled.groupBy("label").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("rows")
    )
    members = lookup_join(
        labelled,
        materialize(representatives.filter("rows > 1")),
        ["label"],
        spread_by="doc_id",
    )
    decisions = members.groupBy(
        F.xxhash64("doc_id").alias("_near_id"), F.col("node").alias("_near_node")
    ).agg(
        F.when(F.bool_or(sort_key == F.col("first")), F.count("*"))
        .otherwise(0)
        .alias("_near_stays")
    )

    join_keys = {
        "_near_id": F.xxhash64(F.col("doc_id").cast("bigint")),
        "_near_node": _node_id(),
    }
    decisions = materialize(decisions.filter("_near_stays <> 1"))
    flagged = bloom_filter_join(
        documents.withColumns(join_keys), decisions, list(join_keys), "left"
    )
    deduplicated = flagged.filter("_near_stays IS NULL")
    if not decisions.filter("_near_stays > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("_near_stays > 1").dropDuplicates(list(join_keys))
        )
    return deduplicated.drop(*decisions.columns)


def _node_id() -> Column:
    return F.xxhash64(arrays.encode_utf8("text"))


def _label_components(
    documents: DataFrame, similarity: Similarity, sizes: TaskSizes
) -> DataFrame:
    """Return ``doc_id``, ``node``, ``n_shingles`` and ``label``, the node id that identifies the row's component."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.blocks(batches, "text", _BLOCK_BYTES // 8):
            yield block.drop_columns("text").append_column(
                "n_shingles", pa.array(similarity.sets(block["text"])[1])
            )

    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        _node_id().alias("node"),
        arrays.encode_utf8("text").alias("text"),
    )
    shingle_counts = repartition_if_small(rows, "doc_id").mapInArrow(
        count_shingles, "doc_id bigint, node bigint, n_shingles bigint"
    )
    shingle_counts = materialize(shingle_counts)
    members = materialize(
        _build_candidate_groups(
            repartition_if_small(rows, "doc_id").drop("doc_id"),
            shingle_counts,
            similarity,
            sizes,
        )
    )

    first_groups = members.groupBy("node").agg(
        F.min(F.struct("band", "pivot")).alias("group")
    )
    first_groups = materialize(first_groups.select("node", "group.*"))
    texts = _deduplicate_by_node(
        bloom_filter_join(rows, first_groups.select("node"), ["node"], "inner")
    )
    edges = materialize(
        _find_similarity_edges(
            _build_group_tiles(first_groups, sizes), texts, similarity
        )
    )
    tiles = _build_cross_component_tiles(
        materialize(_with_labels(members, edges, "pivot")), sizes
    )
    edges = edges.unionByName(_find_similarity_edges(tiles, texts, similarity))
    return materialize(_with_labels(shingle_counts, edges, "doc_id"))


def _deduplicate_by_node(df: DataFrame) -> DataFrame:
    """Return one text per node. Spark keeps only each task's first row per node before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("doc_id"))
    return materialize(
        df.withColumn("place", row_number).filter("place = 1").select("node", "text")
    )


def _with_labels(df: DataFrame, edges: DataFrame, spread_by: str) -> DataFrame:
    joined = lookup_join(
        df, materialize(connected_components(edges)), ["node"], "left", spread_by
    )
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _build_candidate_groups(
    texts: DataFrame,
    shingle_counts: DataFrame,
    similarity: Similarity,
    sizes: TaskSizes,
) -> DataFrame:
    """Map each ``node`` to the groups of its rarest signatures, keyed by ``band`` and ``pivot`` (minimum node id)."""
    sets_by_band = _count_sets_by_band(shingle_counts, similarity)
    bucket_counts = {
        band: math.ceil(
            set_count * similarity.signature_count(band) / sizes.bucket_signatures
        )
        for band, set_count in sets_by_band.items()
    }
    may_be_hot = max(sets_by_band.values(), default=0) > sizes.hot_holders
    hot_signatures = (
        _find_hot_signatures(texts, similarity, sizes)
        if may_be_hot
        else (np.empty(0, np.int64), np.empty(0, np.int64))
    )
    finder = _SharedSignatureFinder(
        similarity,
        bucket_counts,
        texts.sparkSession.sparkContext.broadcast(hot_signatures),
    )

    packed = texts.mapInArrow(
        finder.pack,
        "band int, bucket int, nodes binary, spares binary, counts binary, signatures binary",
    )
    shared = packed.groupBy("band", "bucket").applyInArrow(
        lambda bucket: finder.count(bucket),
        "band int, node bigint, spare int, holders int, pivot bigint",
    )
    counts = shared.groupBy(*shared.columns).count()
    suffix_sum = F.sum("count").over(
        Window.partitionBy("node", "band").orderBy(F.desc("holders"), F.desc("pivot"))
    )
    return (
        counts.withColumn("later", suffix_sum)
        .filter("later > spare")
        .select("node", "band", "pivot")
        .distinct()
    )


def _count_sets_by_band(
    shingle_counts: DataFrame, similarity: Similarity
) -> dict[int, int]:
    """Count the shingle sets in each band. There are at most 64 bands, so the result is safe to collect."""
    bands = f"explode(sequence(length(bin(n_shingles)), length(bin(n_shingles * 100 div {similarity.percent}))))"
    return dict(
        shingle_counts.filter("n_shingles > 0")
        .selectExpr(f"{bands} AS band")
        .groupBy("band")
        .count()
        .collect()
    )


def _find_hot_signatures(
    texts: DataFrame, similarity: Similarity, sizes: TaskSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted signatures that would skew a bucket, and a pivot for each.

    Detection is based on a sample. Missing a hot signature only affects performance.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.blocks(batches, "text", _BLOCK_BYTES):
            for _, rows, signatures, _ in similarity.signatures(
                *similarity.sets(block["text"])
            ):
                yield pa.record_batch(
                    {
                        "signature": signatures.view(np.int64),
                        "node": block["node"].take(rows),
                    }
                )

    sample_interval = max(1, sizes.hot_holders // _HOT_SAMPLE_THRESHOLD)
    sample = texts.filter(F.pmod("node", F.lit(sample_interval)) == 0).distinct()
    counts = sample.mapInArrow(
        compute_signatures, "signature bigint, node bigint"
    ).groupBy("signature")
    counts = counts.agg(F.count("*").alias("holders"), F.min("node").alias("pivot"))
    ranked = counts.filter(
        F.col("holders") * sample_interval >= sizes.hot_holders
    ).orderBy(F.desc("holders"), "signature")
    hot_signatures = ranked.limit(_MAX_HOT_SIGNATURES).toArrow().sort_by("signature")
    return hot_signatures["signature"].to_numpy(), hot_signatures["pivot"].to_numpy()


@dataclass(frozen=True)
class _SharedSignatureFinder:
    """Finds the signatures shared by multiple nodes.

    Signatures outnumber words, so they are shuffled as packed arrays of four-byte values rather than as rows. Two with
    the same bucket and truncated value are treated as equal, which can only add candidates. A ``hot`` signature is not
    counted: it is encoded as its index in the hot list and salted by node id across the negative buckets.
    """

    similarity: Similarity
    buckets: dict[int, int]
    hot: Broadcast[tuple[np.ndarray, np.ndarray]]

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in arrays.blocks(batches, "text", _BLOCK_BYTES):
            unseen = {
                node: row
                for row, node in enumerate(block["node"].to_pylist())
                if node not in seen
            }
            seen.update(unseen)
            if unseen:
                nodes = np.array(list(unseen), np.int64)
                texts = block["text"].take(list(unseen.values()))
                for band, rows, signatures, spares in self.similarity.signatures(
                    *self.similarity.sets(texts)
                ):
                    yield self._parcels(band, nodes, spares, rows, signatures)

    def _parcels(
        self,
        band: int,
        nodes: np.ndarray,
        spares: np.ndarray,
        rows: np.ndarray,
        signatures: np.ndarray,
    ) -> pa.RecordBatch:
        bucket_count = self.buckets[band]
        hot_signatures = self.hot.value[0]
        buckets = ((signatures >> 32) * np.uint64(bucket_count) >> 32).astype(
            np.min_scalar_type(-bucket_count)
        )
        truncated = signatures.astype(np.uint32)
        if len(hot_signatures):
            hot_indices = np.minimum(
                np.searchsorted(hot_signatures, signatures.view(np.int64)),
                len(hot_signatures) - 1,
            )
            is_hot = hot_signatures[hot_indices] == signatures.view(np.int64)
            salted = (
                arrays.mix64(signatures[is_hot] + nodes[rows[is_hot]].view(np.uint64))
                % bucket_count
            )
            buckets[is_hot], truncated[is_hot] = (
                -1 - salted.view(np.int64),
                hot_indices[is_hot],
            )

        order = np.argsort(buckets, kind="stable")
        buckets, rows = buckets[order], rows[order]
        run_starts, counts = arrays.runs(buckets, rows)
        bucket_starts = arrays.run_starts(buckets[run_starts])
        offsets = np.append(bucket_starts, len(run_starts))
        return pa.record_batch(
            {
                "band": np.full(len(bucket_starts), band, np.int32),
                "bucket": buckets[run_starts[bucket_starts]].astype(np.int32),
                "nodes": arrays.to_binary_array(nodes[rows[run_starts]], offsets),
                "spares": arrays.to_binary_array(
                    spares[rows[run_starts]].astype(np.int32), offsets
                ),
                "counts": arrays.to_binary_array(counts.astype(np.int32), offsets),
                "signatures": arrays.to_binary_array(
                    truncated[order], np.append(run_starts[bucket_starts], len(order))
                ),
            }
        )

    def count(self, packed: pa.Table) -> pa.Table:
        """Return a row per node and shared signature, with its node count (``holders``) and minimum node id."""

        def unpack(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(packed[name].to_pylist()), dtype)

        # Deduplicate nodes, since several tasks may have emitted the same one.
        nodes, first_indices = np.unique(unpack("nodes", np.int64), return_index=True)
        counts = unpack("counts", np.int32)
        signatures = unpack("signatures", np.uint32)[
            arrays.ranges(
                arrays.lengths_to_offsets(counts)[first_indices], counts[first_indices]
            )
        ]
        rows = arrays.lengths_to_segment_ids(counts[first_indices])
        if packed["bucket"][0].as_py() < 0:
            node_counts = np.full(len(rows), np.iinfo(np.int32).max)
            pivots = self.hot.value[1][signatures]
        else:
            entries = np.sort(signatures.astype(np.uint64) << 32 | rows.view(np.uint64))
            starts, lengths = arrays.runs(entries >> 32)
            starts = starts[lengths > 1]
            lengths = lengths[lengths > 1]
            rows = entries[arrays.ranges(starts, lengths)].astype(np.uint32)
            node_counts = np.repeat(lengths, lengths)
            pivots = np.repeat(nodes[entries[starts].astype(np.uint32)], lengths)
        return pa.table(
            {
                "band": np.full(len(rows), packed["band"][0].as_py(), np.int32),
                "node": nodes[rows],
                "spare": unpack("spares", np.int32)[first_indices[rows]],
                "holders": node_counts.astype(np.int32),
                "pivot": pivots,
            }
        )


def _block_count(node_count: Column, sizes: TaskSizes) -> Column:
    """Return the number of blocks to split ``node_count`` nodes into.

    Each node is weighted by its band's maximum set size, with a floor that limits a block to a few thousand nodes.
    """
    weight = F.pow(2, F.greatest("band", F.lit(8)))
    return F.least(node_count, F.ceil(node_count * weight / sizes.block_shingles))


def _build_group_tiles(members: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Assign each multi-node group to one ``tile``, splitting large groups across several."""
    groups = materialize(members.groupBy("band", "pivot").count().filter("count > 1"))
    block = F.pmod("node", _block_count(F.col("count"), sizes))
    return lookup_join(members, groups, ["band", "pivot"], spread_by="node").select(
        F.xxhash64("band", "pivot", block).alias("tile"),
        "node",
        F.col("node").alias("label"),
    )


def _build_cross_component_tiles(members: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Build two-block tiles that cover every node pair in a group, except pairs within its largest component."""
    components = members.groupBy("band", "pivot", "label").count()
    groups = components.groupBy("band", "pivot").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"),
        _block_count(F.max("count"), sizes).alias("main_blocks"),
        _block_count(F.sum("count") - F.max("count"), sizes).alias("stray_blocks"),
    )
    joined = lookup_join(
        members,
        materialize(groups.filter("stray_blocks > 0")),
        ["band", "pivot"],
        spread_by="node",
    )

    in_main = F.col("label") == F.col("main")
    other_blocks = F.col("stray_blocks")
    block = F.when(in_main, other_blocks + F.pmod("node", "main_blocks")).otherwise(
        F.pmod("node", other_blocks)
    )
    partner_count = F.when(in_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    paired = joined.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), partner_count - 1)).alias("partner"),
    )
    tile = F.xxhash64(
        "band", "pivot", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return paired.filter("block <> partner").select(tile.alias("tile"), "node", "label")


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the labels of similar texts within each tile."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges_per_tile = (
            similarity.links(tile["text"], tile["label"].to_numpy())
            for tile in arrays.groups(batches, "tile")
        )
        edges = np.array(
            [edge for edges in edges_per_tile for edge in edges], np.int64
        ).reshape(-1, 2)
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    tiles_with_text = (
        tiles.join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return tiles_with_text.mapInArrow(compare, "a bigint, b bigint")
