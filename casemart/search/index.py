"""Stored inverted index for keyword and hybrid search."""

from __future__ import annotations

import math
import zlib
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from casemart.functions.membership import is_in
from casemart.model import string_columns_ddl
from casemart.runtime import (
    collect_at_most,
    fits_broadcast,
    create_local_df,
    materialize,
    run_concurrently,
)
from casemart.search.postings import (
    CORPUS_STATS_TERM,
    DOCUMENT_KEY,
    Postings,
    build_posting_lists,
    invert_by_term,
    list_schema,
)
from casemart.search.segments import SegmentedIndex
from casemart.sources.folders import literal_path
from casemart.sources.tables import SMALL_PAGE_OPTIONS, Table, Write

# Maximum number of hits to fetch with a pushed-down filter, which lets Parquet skip all other pages.
MAX_FILTERED_HITS = 1_000

# Segments up to this size use a single bucket. Larger segments hash their terms, with a bucket count from this list.
DOCUMENTS_PER_BUCKET = 250_000
_BUCKET_COUNTS = [4**power for power in range(7)]

# Each task sorts and writes the postings of about this many documents, into at most this many buckets.
DOCUMENTS_PER_WRITER = 60_000
_BUCKETS_PER_WRITER = 4

# Documents are stored in input order. A Bloom filter on each row group's ids locates a hit's row group regardless of
# that order.
DOCUMENTS_PER_ROW_GROUP = 16_000

_DOCUMENT_OPTIONS = SMALL_PAGE_OPTIONS | {
    "compression": "zstd",
    "parquet.block.row.count.limit": str(DOCUMENTS_PER_ROW_GROUP),
    "parquet.bloom.filter.enabled#row_id": "true",
    "parquet.bloom.filter.expected.ndv#row_id": str(DOCUMENTS_PER_ROW_GROUP),
    "parquet.bloom.filter.fpp#row_id": "0.001",
}
# Parquet v2 delta-encodes the ids in a posting list. The dictionary is sized to hold a file's norms, but Parquet keeps
# dictionary encoding only if it saves space on the first page. Small pages would have too few repeated norms for that.
_POSTING_LIST_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": str(2 << 20),
}


class SearchIndex(SegmentedIndex):
    """Inverted index that stores posting lists by term, plus the documents to return for hits.

    A search lists only the bucket folders for its terms. The files are sorted, so it reads only the pages that match
    its terms and filter. Each document's stored data is independent of other documents, so adding a segment leaves
    existing segments unchanged.
    """

    def postings(self, terms: Sequence[str] | None = None) -> Postings:
        """Return the stored postings for ``terms``, or for all terms if ``None``."""
        folder = self._builds.current()
        postings_table, _ = self._tables(folder)
        posting_lists = (
            postings_table.read()
            if terms is None
            else postings_table.read_terms([CORPUS_STATS_TERM, *terms])
        )
        return Postings(
            posting_lists.filter(
                F.col("segment") <= max(self._segments_in(folder), default=-1)
            ),
            terms,
        )

    def vocabulary(self) -> DataFrame:
        """Return ``num_documents``, ``new_documents`` (added since the build) and ``num_occurrences`` per ``term``."""
        is_new = F.col("segment") > min(self.segments(), default=0)
        segment_stats = self.postings().statistics("segment")
        return segment_stats.groupBy("term").agg(
            F.sum("num_documents").alias("num_documents"),
            F.sum(F.when(is_new, F.col("num_documents")).otherwise(0)).alias(
                "new_documents"
            ),
            F.sum("num_occurrences").alias("num_occurrences"),
        )

    def fetch(self, hits: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the requested stored ``columns`` (text or attributes) to ``hits``."""
        if unknown := set(columns) - {self.text, *self.attributes}:
            raise ValueError(f"The index does not store {sorted(unknown)}.")
        _, documents = self._tables(self._builds.current())
        return (
            fetch_documents(hits, documents.read().select(*DOCUMENT_KEY, *columns))
            if columns
            else hits
        )

    def _tables(self, folder: str) -> tuple[_BucketedPostingLists, Table]:
        postings_schema = f"{list_schema(self.attributes)}, bucket int"
        sort_columns = ["term", *self.attributes]
        document_schema = (
            f"row_id bigint, {string_columns_ddl([*self.attributes, self.text])}"
        )
        return (
            _BucketedPostingLists(
                self.spark,
                f"{folder}/postings",
                postings_schema,
                "segment",
                sort_columns,
                _POSTING_LIST_OPTIONS,
            ),
            Table(
                self.spark,
                f"{folder}/documents",
                document_schema,
                "segment",
                write_options=_DOCUMENT_OPTIONS,
            ),
        )

    def _store(self, folder: str, rows: DataFrame, segment: int) -> None:
        segment_size = 1 if fits_broadcast(rows) else rows.count()
        # Every bucket duplicates the document norms, so the bucket count grows only with the square root of the size.
        min_buckets = math.sqrt(segment_size / DOCUMENTS_PER_BUCKET)
        num_buckets = next(
            (
                num_buckets
                for num_buckets in _BUCKET_COUNTS
                if num_buckets >= min_buckets
            ),
            _BUCKET_COUNTS[-1],
        )
        documents = rows.select("row_id", *self.attributes, self.text)
        if num_buckets == 1:
            posting_lists = build_posting_lists(rows, self.text, self.attributes)
        else:
            # Every group duplicates the per-document values, so use as few as the buckets-per-writer limit allows.
            num_groups = max(4, num_buckets // _BUCKETS_PER_WRITER)
            splits_per_group = math.ceil(
                segment_size / DOCUMENTS_PER_WRITER / num_groups
            )
            posting_lists = invert_by_term(
                rows, self.text, self.attributes, num_groups, splits_per_group
            )
        posting_lists = posting_lists.withColumn(
            "bucket", num_buckets + F.crc32(F.col("term").cast("binary")) % num_buckets
        )
        postings_table, document_table = self._tables(folder)
        run_concurrently(
            self.spark,
            lambda: postings_table.put(posting_lists, segment),
            lambda: document_table.put(documents, segment),
        )


class _BucketedPostingLists(Table):
    """Posting lists partitioned by ``bucket``, computed per segment as ``num_buckets + crc32(term) % num_buckets``.

    This lets a reader enumerate every folder that may contain a term without knowing the size of each segment.
    """

    def read_terms(self, terms: Collection[str]) -> DataFrame:
        """Read the posting lists in the buckets that may contain ``terms``."""
        buckets = {
            num_buckets + zlib.crc32(term.encode()) % num_buckets
            for term in terms
            for num_buckets in _BUCKET_COUNTS
        }
        live_paths = {write.path for write in self._live().values()}
        names = self._folder.find(f"*/terms={{{','.join(map(str, buckets))}}}")
        folders = sorted(f"{self._folder.path}/{name}" for name in names)
        return self._read_folders(
            [folder for folder in folders if folder.rpartition("/")[0] in live_paths]
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_rows = rows.withColumn("terms", F.col("bucket")).sortWithinPartitions(
            "terms", *self._sort_by
        )
        return sorted_rows.write.partitionBy("terms")

    def _scan(self, writes: Iterable[Write]) -> DataFrame:
        if paths := sorted({literal_path(write.path) for write in writes}):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return super()._scan([])


def fetch_documents(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``hits`` to ``documents``, pushing down a ``row_id`` filter when there are few enough hits."""
    collected_hits = collect_at_most(hits, MAX_FILTERED_HITS)
    if collected_hits is None:
        return materialize(hits).join(documents, DOCUMENT_KEY)
    matched_documents = documents.filter(
        is_in("row_id", {hit.row_id for hit in collected_hits})
    )
    return F.broadcast(
        create_local_df(hits.sparkSession, collected_hits, hits.schema)
    ).join(matched_documents, DOCUMENT_KEY)
