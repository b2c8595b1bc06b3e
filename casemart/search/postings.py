"""Posting lists: the documents that contain each term, with their term frequencies.

Posting lists are built within each partition, one block (Arrow batch) at a time. This needs no shuffle, and a term
that appears in every document causes no skew. It is also several times faster than exploding and grouping the tokens.

All documents in a list share the same attributes, and each posting carries everything needed for scoring. A search
therefore reads and shuffles only the postings of its own terms, and its filter is pushed down to the scan.

A document's norm is encoded as ``surplus_norm``: the squared norm minus the document length. Terms that occur once
contribute nothing to it, so many documents share a value and Parquet can dictionary-encode the column. If the length
exceeds the squared norm, subtracting could lose precision, so the negated squared norm is stored instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.batches import (
    factorize_columns,
    get_parent_indices,
    find_run_boundaries,
    tokenize_batch,
)
from casemart.functions.membership import is_in
from casemart.model import string_columns_ddl
from casemart.runtime import materialize, repartition_if_small

# A segment is one set of rows indexed together; ``row_id`` need only be unique within it.
DOCUMENT_KEY = ["row_id", "segment"]

# Sentinel term that never occurs in a text. Its row in each block holds the number of non-empty documents and their
# total token count, so aggregating it gives corpus-wide statistics.
CORPUS_STATS_TERM = ""

# After a shuffle, per-block posting lists are merged in batches of about this many postings.
POSTINGS_PER_MERGE = 2_000_000

# Limits the block size, because shuffled postings encode their document index as a 16-bit delta from the previous one.
_MAX_PACKED_DOCUMENTS = 1 << 15
_DOCUMENT_COLUMNS = ["row_id", "length", "surplus_norm", "combination"]


class Postings:
    """The output of :func:`build_posting_lists` plus a ``segment`` column, optionally filtered to ``terms``."""

    def __init__(self, posting_lists: DataFrame, terms: Sequence[str] | None = None):
        self._blocks = posting_lists.where(F.col("term") == CORPUS_STATS_TERM)
        self._lists = posting_lists.where(
            F.col("term") != CORPUS_STATS_TERM
            if terms is None
            else is_in("term", terms)
        )

    @classmethod
    def scan(
        cls,
        rows: DataFrame,
        text: str,
        attributes: Sequence[str],
        terms: Sequence[str] | None,
    ) -> Postings:
        """Build postings for ``terms`` in one pass over unindexed rows. Sufficient for a single batch of searches."""
        return cls(
            materialize(build_posting_lists(rows, text, attributes, terms)).withColumn(
                "segment", F.lit(0)
            )
        )

    def corpus_size(self) -> tuple[int, int]:
        """Return the number of documents with at least one token, and the total token count."""
        num_documents, num_tokens = self._blocks.agg(
            F.sum("num_documents"), F.sum("num_occurrences")
        ).first()
        return num_documents or 0, num_tokens or 0

    def statistics(self, *keys: str) -> DataFrame:
        """Sum ``num_documents`` and ``num_occurrences`` by ``term`` and ``keys``, without reading the postings."""
        sums = [
            F.sum(name).alias(name) for name in ("num_documents", "num_occurrences")
        ]
        return self._lists.groupBy("term", *keys).agg(*sums)

    def lists(self) -> DataFrame:
        """Return the posting lists as stored, each with its ``postings`` array."""
        return self._lists

    def entries(self, filters: Mapping[str, str] | None = None) -> DataFrame:
        """Return one row per term and document, with ``tf``, the document key, attributes, ``length`` and ``norm``.

        Only lists that match the attribute values in ``filters`` are read.
        """
        posting_lists = self._lists.drop("num_documents", "num_occurrences")
        for attribute, value in (filters or {}).items():
            posting_lists = posting_lists.where(F.col(attribute) == str(value))
        entries = posting_lists.select(
            *posting_lists.drop("postings").columns, F.inline("postings")
        )
        encoded_norm = F.coalesce(
            "surplus_norm",
            F.raise_error("The index has an older layout. Build it again."),
        )
        squared_norm = F.when(encoded_norm < 0, -encoded_norm).otherwise(
            F.col("length") + encoded_norm
        )
        return entries.withColumn("norm", F.sqrt(squared_norm)).drop("surplus_norm")


def list_schema(attributes: Sequence[str]) -> str:
    """Return the posting list schema as a DDL string."""
    return (
        f"{string_columns_ddl(['term', *attributes])}, num_documents bigint, num_occurrences bigint,"
        " postings array<struct<row_id: bigint, tf: int, length: int, surplus_norm: double>>"
    )


def build_posting_lists(
    rows: DataFrame,
    text: str,
    attributes: Sequence[str],
    terms: Sequence[str] | None = None,
) -> DataFrame:
    """Build a posting list per block of ``rows``, attribute combination and term, optionally only for ``terms``."""
    schema = StructType.fromDDL(list_schema(attributes))
    arrow_schema = to_arrow_schema(schema)

    def invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = _count_terms(batch, attributes)
            yield from _to_record_batches(
                [_corpus_stats_row(*block.size()), block.restricted(terms).lists()],
                arrow_schema,
            )

    return _lowercase_documents(rows, text, attributes).mapInArrow(
        invert_batches, schema
    )


def invert_by_term(
    rows: DataFrame, text: str, attributes: Sequence[str], groups: int, pieces: int
) -> DataFrame:
    """Build all posting lists, hashed by term (CRC-32) into ``groups`` buckets of ``pieces`` partitions each.

    The shuffle moves one compressed row per block and bucket, which stores document fields once rather than in every
    posting. Blocks are then merged, giving fewer and longer lists than :func:`build_posting_lists`.
    """
    schema = StructType.fromDDL(list_schema(attributes))
    values_ddl = "".join(f"value_{i} array<string>, " for i in range(len(attributes)))
    packed_schema = StructType.fromDDL(
        f"group int, num_documents bigint, num_occurrences bigint, {values_ddl}"
        " row_id array<bigint>, length array<int>, surplus_norm array<double>, combination array<int>,"
        " term array<string>, holders array<int>, gap array<smallint>, tf array<int>"
    )
    arrow_schema = to_arrow_schema(schema)
    packed_arrow_schema = to_arrow_schema(packed_schema)
    postings_per_merge = POSTINGS_PER_MERGE

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_PACKED_DOCUMENTS):
                block = _count_terms(
                    batch.slice(start, _MAX_PACKED_DOCUMENTS), attributes
                )
                yield from map(
                    _compress_block,
                    _to_record_batches(block.packed(groups), packed_arrow_schema),
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in _decompress_and_rebatch(batches, postings_per_merge):
            totals = [
                pc.sum(packed[name]).as_py()
                for name in ("num_documents", "num_occurrences")
            ]
            stats_rows = [_corpus_stats_row(*totals)] if any(totals) else []
            yield from _to_record_batches(
                [*stats_rows, _merge_blocks(packed, attributes).lists()], arrow_schema
            )

    partition_id = F.col("group") * pieces + F.pmod(F.hash("first_id"), F.lit(pieces))
    blocks = _lowercase_documents(rows, text, attributes).mapInArrow(
        pack, "group int, first_id bigint, block binary"
    )
    return blocks.repartitionById(groups * pieces, partition_id).mapInArrow(
        unpack, schema
    )


class _PostingBlock(NamedTuple):
    """A block of ``documents`` and their postings, each a ``vocabulary`` index, document index and term frequency.

    Postings are sorted by term, then by the document's ``combination``, an index into the attribute ``values``.
    """

    documents: pa.RecordBatch
    values: dict[str, pa.Array]
    vocabulary: pa.Array
    term_of: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    def size(self) -> tuple[int, int]:
        lengths = self.documents["length"].to_numpy()
        return np.count_nonzero(lengths), lengths.sum()

    def restricted(self, terms: Sequence[str] | None) -> _PostingBlock:
        if terms is None:
            return self
        mask = np.asarray(
            pc.is_in(self.vocabulary, pa.array(terms, self.vocabulary.type))
        )[self.term_of]
        return self._replace(
            term_of=self.term_of[mask],
            places=self.places[mask],
            counts=self.counts[mask],
        )

    def lists(self) -> dict:
        docs = self.documents.take(self.places)
        combinations = docs["combination"].to_numpy()
        boundaries = find_run_boundaries((self.term_of << 32) + combinations)
        starts = boundaries[:-1]
        fields = {"row_id": docs["row_id"], "tf": self.counts} | {
            col: docs[col] for col in ("length", "surplus_norm")
        }
        return {
            "term": self.vocabulary.take(self.term_of[starts]),
            **{
                name: column.take(combinations[starts])
                for name, column in self.values.items()
            },
            "num_documents": np.diff(boundaries),
            "num_occurrences": np.add.reduceat(self.counts, starts, dtype=np.int64),
            "postings": pa.ListArray.from_arrays(
                boundaries, pa.record_batch(fields).to_struct_array()
            ),
        }

    def packed(self, groups: int) -> Iterator[dict]:
        term_buckets = [
            zlib.crc32(term.encode()) % groups for term in self.vocabulary.to_pylist()
        ]
        posting_buckets = np.array(term_buckets, np.int16)[self.term_of]
        for bucket in range(groups):
            posting_indices = np.flatnonzero(posting_buckets == bucket)
            doc_mask = (
                np.bincount(self.places[posting_indices], minlength=len(self.documents))
                > 0
            )
            boundaries = find_run_boundaries(self.term_of[posting_indices])
            arrays = {
                **{
                    f"value_{i}": column
                    for i, column in enumerate(self.values.values())
                },
                **{
                    name: self.documents[name].filter(doc_mask)
                    for name in _DOCUMENT_COLUMNS
                },
                "term": self.vocabulary.take(
                    self.term_of[posting_indices[boundaries[:-1]]]
                ),
                "holders": np.diff(boundaries),
                "gap": np.diff(
                    (doc_mask.cumsum() - 1)[self.places[posting_indices]], prepend=0
                ),
                "tf": self.counts[posting_indices],
            }
            # Corpus statistics are stored under the empty term, which hashes to bucket 0.
            num_documents, num_occurrences = (0, 0) if bucket else self.size()
            row = {
                "group": [bucket],
                "num_documents": [num_documents],
                "num_occurrences": [num_occurrences],
            }
            yield row | {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }


def _lowercase_documents(
    rows: DataFrame, text: str, attributes: Sequence[str]
) -> DataFrame:
    # If a small input is shuffled anyway, partitioning by attributes gives fewer and longer posting lists.
    documents = repartition_if_small(
        rows.select("row_id", *attributes, text), *(attributes or ["row_id"])
    )
    return documents.select("row_id", *attributes, F.lower(text).alias("_text"))


def _count_terms(batch: pa.RecordBatch, attributes: Sequence[str]) -> _PostingBlock:
    combinations = factorize_columns(batch, attributes)
    batch, combinations = batch.take(np.argsort(combinations, kind="stable")), np.sort(
        combinations
    )
    values = {
        name: batch[name].take(find_run_boundaries(combinations)[:-1])
        for name in attributes
    }

    vocabulary, token_doc_indices, token_ids = tokenize_batch(batch["_text"])
    term_doc_keys, counts = np.unique(
        token_ids * len(batch) + token_doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(term_doc_keys, len(batch))
    lengths = np.bincount(token_doc_indices, minlength=len(batch))
    squared_norms = np.bincount(
        doc_indices, (1 + np.log(counts)) ** 2, len(batch)
    ).astype(float)
    encoded_norms = np.where(
        squared_norms < lengths, -squared_norms, squared_norms - lengths
    )
    documents = pa.record_batch(
        [batch["row_id"], lengths, encoded_norms, combinations], _DOCUMENT_COLUMNS
    )
    return _PostingBlock(documents, values, vocabulary, term_ids, doc_indices, counts)


def _compress_block(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Compress a packed block into one row with zstd. The default shuffle codec does poorly on such small integers."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, packed.schema, options=options) as writer:
        writer.write_batch(packed)
    first_id = pa.array(
        packed["row_id"][0].values[:1].to_pylist() or [None], pa.int64()
    )
    return pa.record_batch(
        {
            "group": packed["group"],
            "first_id": first_id,
            "block": [sink.getvalue().to_pybytes()],
        }
    )


def _decompress_and_rebatch(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Decompress packed blocks into batches of about ``target_size`` postings, regardless of input batch size."""
    buffer, num_postings = [], 0
    for block in (block for batch in batches for block in batch["block"]):
        buffer.append(row := pa.ipc.open_stream(block.as_py()).read_next_batch())
        if (num_postings := num_postings + len(row["tf"][0])) >= target_size:
            yield pa.concat_batches(buffer)
            buffer, num_postings = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_blocks(packed: pa.RecordBatch, attributes: Sequence[str]) -> _PostingBlock:
    """Merge several packed blocks into a single posting block."""

    def flatten(name: str) -> pa.Array:
        return pc.list_flatten(packed[name])

    def get_block_offsets(target: str, name: str) -> np.ndarray:
        sizes = pc.list_value_length(packed[target]).to_numpy()
        return (sizes.cumsum() - sizes)[get_parent_indices(packed[name])]

    values = {name: flatten(f"value_{i}") for i, name in enumerate(attributes)}
    combinations = flatten("combination").to_numpy()
    if attributes:
        codes = factorize_columns(pa.record_batch(values), attributes)
        canonical_indices = np.unique(codes, return_index=True)[1][codes]
        combinations = canonical_indices[
            combinations + get_block_offsets("value_0", "combination")
        ]
    documents = pa.record_batch(
        [*map(flatten, _DOCUMENT_COLUMNS[:-1]), combinations], _DOCUMENT_COLUMNS
    )

    doc_indices = np.concatenate(
        [gaps.values.to_numpy().cumsum() for gaps in packed["gap"]]
    ) + get_block_offsets("row_id", "gap")
    terms = flatten("term").dictionary_encode()
    term_ids = (
        terms.indices.to_numpy().astype(np.int64).repeat(flatten("holders").to_numpy())
    )
    order = np.argsort((term_ids << 32) + combinations[doc_indices], kind="stable")
    return _PostingBlock(
        documents,
        values,
        terms.dictionary,
        term_ids[order],
        doc_indices[order],
        flatten("tf").to_numpy()[order],
    )


def _corpus_stats_row(num_documents: int, num_occurrences: int) -> dict:
    return {
        "term": [CORPUS_STATS_TERM],
        "num_documents": [num_documents],
        "num_occurrences": [num_occurrences],
    }


def _to_record_batches(
    tables: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in tables:
        arrays = [
            columns.get(field.name, pa.nulls(len(columns["term"]), field.type))
            for field in schema
        ]
        yield pa.record_batch(arrays, schema=schema)
