"""Web archives in the WARC 1.1 format (ISO 28500), with payload deduplication and indexed random access."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.hashing import DIGEST_COLUMNS, digest
from casemart.llm.archive_files import (
    GzipMemberReader,
    GzipMemberStore,
    GzipMemberWriter,
    map_rows,
)
from casemart.llm.arrays import encode_utf8
from casemart.llm.bloom import bloom_filter_join
from casemart.llm.capture_index import CaptureIndex
from casemart.llm.urls import reversed_host_key
from casemart.operators.lookup import lookup_join
from casemart.runtime import create_local_df, materialize

# Standard WARC profile for a revisit record whose payload is identical to that of another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITTEN_RECORD_SCHEMA = "key string, page_id bigint, record_type string, digest string, offset bigint, length bigint, file string"
_CAPTURE_SCHEMA = (
    "page_id bigint, record_type string, digest string, file string, offset bigint, length bigint, "
    "payload_file string, payload_offset bigint, payload_length bigint"
)
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"
_LOCATION_COLUMNS = ["file", "offset", "length"]

# Requested records are partitioned by file and byte ranges of this size. Each task reads them in offset order.
_RANGE_BYTES = 1 << 20

# Caps memory use: a file's index entries are buffered until it is published and its name is known.
_MAX_FILE_RECORDS = 200_000


class WebArchive:
    """An archive of ``.warc.gz`` files in ``path/records``, indexed in ``path/index``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = GzipMemberStore(spark, f"{path}/records")
        self.index = CaptureIndex(spark, f"{path}/index")

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        max_file_bytes: int = 1 << 30,
        lines_per_block: int = 1000,
    ) -> WebArchive:
        """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in the new directory ``path``.

        The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the page with the highest ID becomes a response record and the others become revisit records.
        A null ID sorts lowest, and duplicate rows are each written with the same record type. A null URL is stored as
        ``about:blank``, and characters that are invalid in a header are percent-encoded. Only pages with a duplicate
        payload are shuffled.
        """
        archive = cls(pages.sparkSession, path)
        store = archive._store
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            row = next(rows, None)
            while row:
                writer, index_entries = GzipMemberWriter(store), []
                while (
                    row
                    and writer.size < max_file_bytes
                    and len(index_entries) < _MAX_FILE_RECORDS
                ):
                    key, page_id, url, payload, response_id = row
                    refers_to = None if response_id == page_id else response_id
                    sha1 = _payload_digest(payload)
                    location = writer.append(
                        _format_record(
                            page_id, url, warc_date, payload, sha1, refers_to
                        )
                    )
                    index_entries.append(
                        (
                            key,
                            page_id,
                            "response" if refers_to is None else "revisit",
                            sha1,
                            *location,
                        )
                    )
                    row = next(rows, None)
                file = writer.publish(".warc.gz")
                yield from ((*entry, file) for entry in index_entries)

        url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
        df = pages.select(
            F.col("page_id").cast("bigint"), url, encode_utf8("html").alias("payload")
        )
        df = df.select("*", *digest("payload"))
        grouped_by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
            *DIGEST_COLUMNS
        )
        duplicate_digests = grouped_by_digest.agg(
            F.max("page_id").alias("response_id"), F.count("*").alias("pages")
        ).filter("pages > 1")
        df = bloom_filter_join(
            df, materialize(duplicate_digests.drop("pages")), DIGEST_COLUMNS, "left"
        )
        df = df.select(
            reversed_host_key(F.col("url")).alias("key"),
            "page_id",
            "url",
            "payload",
            "response_id",
        )
        archive.index.write(
            _with_payload_locations(
                materialize(map_rows(df, write_files, _WRITTEN_RECORD_SCHEMA))
            ),
            lines_per_block,
        )
        return archive

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the index entries whose canonical URL matches that of any ``url``. Each entry is returned once.

        URLs without a host, including nulls, all match each other.
        """
        key = reversed_host_key(F.make_valid_utf8(F.col("url").cast("string")))
        return self.index.find(
            urls.select(key.alias("low")).withColumn("high", F.col("low")),
            _CAPTURE_SCHEMA,
        )

    def captures_under(self, domain: str) -> DataFrame:
        """Return the index entries for ``domain`` and its subdomains, on default ports only."""
        reversed_host = ",".join(reversed(domain.lower().split(".")))
        key_ranges = [
            (reversed_host + separator, reversed_host + separator + "\U0010ffff")
            for separator in "),"
        ]
        return self.index.find(
            create_local_df(self._spark, key_ranges, "low string, high string"),
            _CAPTURE_SCHEMA,
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given index entries using range reads.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page ID a revisit references), the full
        ``payload`` and its base32 SHA-1 as ``payload_digest``. A payload digest mismatch fails the job.
        """
        store = self._store

        def read_records(locations: Iterator[tuple]) -> Iterator[tuple]:
            record_reader = GzipMemberReader(store)
            response_reader = GzipMemberReader(store)
            for file, offset, length, *payload_location in locations:
                headers, payload = _parse_record(
                    record_reader.read(file, offset, length)
                )
                refers_to = None
                if headers["WARC-Type"] == "revisit":
                    response_headers, payload = _parse_record(
                        response_reader.read(*payload_location)
                    )
                    refers_to = _page_id(response_headers)
                if (
                    headers["WARC-Payload-Digest"]
                    != f"sha1:{(sha1 := _payload_digest(payload))}"
                ):
                    raise ValueError(
                        f"The payload of the record at byte {offset} of {file} is damaged."
                    )
                yield _page_id(headers), headers["WARC-Target-URI"], headers[
                    "WARC-Type"
                ], refers_to, sha1, payload

        locations_df = captures.select(
            *_LOCATION_COLUMNS, *(f"payload_{name}" for name in _LOCATION_COLUMNS)
        )
        # The rows are small but point to large records, so AQE must not coalesce partitions by size.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = locations_df.repartition(
            num_partitions, "file", F.floor(F.col("offset") / _RANGE_BYTES)
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("file", "offset"),
            read_records,
            _RECORD_SCHEMA,
        )


def _with_payload_locations(index_entries: DataFrame) -> DataFrame:
    """Add the response record's location to each revisit entry, avoiding a second index lookup on read."""
    responses = index_entries.filter("record_type = 'response'")
    revisits = index_entries.filter("record_type = 'revisit'")
    referenced_responses = responses.join(
        revisits.select("digest").distinct(), "digest"
    )
    locations_df = referenced_responses.groupBy("digest").agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("place")
    )
    locations_df = locations_df.select(
        "digest",
        *(F.col("place")[name].alias(f"payload_{name}") for name in _LOCATION_COLUMNS),
    )
    resolved_revisits = lookup_join(
        revisits, materialize(locations_df), ["digest"], spread_by="offset"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1}').urn}>"


def _format_record(
    page_id: int | None,
    url: str | None,
    warc_date: str,
    payload: bytes,
    sha1: str,
    refers_to: int | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            "about:blank" if url is None else quote(url, safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Type"] = "revisit"
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, sha1),
        }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[body.index(b"\r\n\r\n") + 4 : int(headers["Content-Length"])]


def _page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None
