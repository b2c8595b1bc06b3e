"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.batches import to_list_array
from casemart.llm.arrays import (
    to_binary_array,
    blocks,
    lengths_to_segment_ids,
    ranges,
    encode_utf8,
)
from casemart.llm.bin_evolution import Island
from casemart.llm.prefix_sums import add_group_row_index
from casemart.llm.shards import assign_hash_shards
from casemart.llm.tokens import BLOCK_BYTES, Encoder, broadcast_tokenizer
from casemart.runtime import materialize, repartition_if_small

# One row per candidate packing, with its destination island for the next epoch and its island of origin.
_POPULATION_SCHEMA = "shard int, island int, origin int, bins int, looseness bigint, sizes array<int>, packing array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Hyperparameters for the island-model genetic algorithm.

    Pieces are partitioned into shards of about ``shard_size``, each packed independently. Each of a shard's
    ``islands`` maintains ``population`` packings and produces ``generations`` offspring in each of the ``epochs``.
    """

    shard_size: int = 20_000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def chunk_documents(
    documents: DataFrame,
    max_tokens: int,
    eos_token_id: int,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split it into pieces of at most ``max_tokens``.

    Only a document's first piece may be shorter than ``max_tokens``. Returns ``doc_id``, the zero-based ``piece`` index,
    its ``start`` offset in the document, its ``length``, and its token ``ids`` as little-endian uint32. Null text is
    treated as empty and yields only ``eos_token_id``. Duplicate rows and rows with null ids are separate documents.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in blocks(batches, "text", BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_ids, offsets = encoder.encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_index = lengths_to_segment_ids(piece_counts)
            piece_index = ranges(0, piece_counts)
            end_offsets = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * max_tokens
            )
            lengths = np.minimum(end_offsets, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": to_binary_array(token_ids, np.append(0, np.cumsum(lengths))),
                }
            )

    texts = repartition_if_small(
        documents.select(
            F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
        ),
        "doc_id",
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each of ``pieces`` (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within it.

    Uses a grouping genetic algorithm. Each island evolves within one task per epoch; in the shuffle between epochs,
    its best packing migrates to the next island in a ring. Islands receive only piece lengths, not token data.

    Lengths must be between 1 and ``max_tokens``. All rows and columns are preserved, with duplicate rows as separate
    pieces. Offsets are contiguous from 0. The result is deterministic regardless of partitioning, except that pieces
    equal in all three columns may swap positions. Duplicate or null ids do not cause shard skew.
    """
    # Materialize the generated ids so they remain stable if an executor is lost.
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_item", F.monotonically_increasing_id()
        )
    )
    items = pieces.select(
        F.col("length").cast("int"), F.xxhash64("doc_id", "piece").alias("lot"), "_item"
    )
    items = _shard_items(items, config.shard_size)
    shards = items.groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("length", "lot", "_item"))).alias("items")
    )

    island_id = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    population = shards.select(
        "shard", island_id.alias("island"), F.col("items.length").alias("sizes")
    )
    for epoch in range(config.epochs):
        population = _evolve_population(population, max_tokens, config, epoch)
    fittest = F.min_by("packing", F.struct("bins", "looseness", "origin"))
    best_packings = population.groupBy("shard").agg(fittest.alias("packing"))

    assignments = shards.join(best_packings, "shard").select(
        "shard", F.inline(F.arrays_zip("items", "packing"))
    )
    sequence_id = F.shiftleft(F.col("shard").cast("bigint"), 32) + F.col("packing")
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "lot", "length", "_item"
    )
    item_offsets = assignments.select(
        "items.*", sequence_id.alias("sequence_id")
    ).select(
        "_item",
        "sequence_id",
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )
    return pieces.join(item_offsets, "_item").drop("_item")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _shard_items(items: DataFrame, shard_size: int) -> DataFrame:
    """Shard items by ``lot``, the hash of document id and piece index, salting the key if duplicates cause skew."""
    sharded_df, _ = assign_hash_shards(items, "lot", shard_size, "shard")
    if (
        sharded_df.groupBy("shard")
        .count()
        .filter(F.col("count") > 2 * shard_size)
        .isEmpty()
    ):
        return sharded_df
    indexed_df = add_group_row_index(items, "lot", ["length", "_item"], "place")
    salted_df = materialize(
        indexed_df.withColumn("lot", F.xxhash64("lot", "place")).drop("place")
    )
    return assign_hash_shards(salted_df, "lot", shard_size, "shard")[0]


def _evolve_population(
    population: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def run_epoch(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = np.asarray(table["sizes"][0].values)
        if not 1 <= sizes.min() <= sizes.max() <= capacity:
            raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
        island = Island(
            sizes,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        if epoch:
            sorted_table = table.sort_by(
                [(name, "ascending") for name in ("origin", "bins", "looseness")]
            )
            packings = [
                np.asarray(packing.values, np.int64)
                for packing in sorted_table["packing"]
            ]
        else:
            packings = island.founders(config.population)

        packings = island.evolve(packings, config.population, config.generations)
        target_islands = [(island_id + 1) % config.islands] + [island_id] * len(
            packings
        )
        packings.insert(0, packings[0])
        bin_counts, slack_penalties = zip(*map(island.cost, packings), strict=True)
        return pa.table(
            {
                "shard": np.full(len(packings), shard_id, np.int32),
                "island": np.array(target_islands, np.int32),
                "origin": np.full(len(packings), island_id, np.int32),
                "bins": np.array(bin_counts, np.int32),
                "looseness": np.array(slack_penalties, np.int64),
                "sizes": to_list_array(np.tile(sizes, (len(packings), 1))),
                "packing": to_list_array(np.array(packings, np.int32)),
            }
        )

    # Rows are small but expensive to process, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(
        population.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    islands = population.repartition(num_partitions, "shard", "island").groupBy(
        "shard", "island"
    )
    return islands.applyInArrow(run_epoch, _POPULATION_SCHEMA)
