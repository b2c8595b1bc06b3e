import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.warc import WebArchive
from casemart.runtime import create_local_df
from tests.llm.support import read_input_rows, generate_text
from tests.support import get_data_dir, sort_rows, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"

# Synthetic test pages, including the WARC record embedded in one of them.
PAGES = [
    *(
        (n, f"https://host{n % 7}.example.org/{n}", f"<p>page {n}</p>")
        for n in range(100)
    ),
    *((n, "http://hot.example.com/", "<p>the same</p>") for n in range(100, 160)),
    (200, None, None),
    (201, "no scheme", ""),
    (
        202,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né",
    ),
    (203, "http://example-two.org/é ", generate_text(1, 100_000)),
    *[(204, "http://example.net/twice", "twice")] * 2,
    (None, "http://example.net/no-id", "twice"),
]


def compute_expected_records(
    pages: list[tuple], min_revisit_bytes: int = 0
) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(page for page in payloads if page[0] is not None)
    }
    records = []
    for page_id, payload in payloads:
        is_revisit = (
            len(payload) >= min_revisit_bytes and max_id_by_payload[payload] != page_id
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        records.append(
            (
                page_id,
                *type_and_reference,
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                payload,
            )
        )
    return sort_rows(records)


@pytest.fixture(scope="module")
def archive_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = create_local_df(spark, PAGES, SCHEMA).withColumns(
        dict.fromkeys(["payload", "key"], F.lit(1))
    )
    WebArchive.write(pages_df, str(path), max_file_bytes=3000, lines_per_block=4)
    return path


@pytest.fixture
def archive(spark, archive_folder):
    return WebArchive(spark, str(archive_folder))


def test_round_trip_preserves_all_pages(spark, archive, as_if_large):
    records_df = archive.read(
        archive.captures_of(create_local_df(spark, PAGES, SCHEMA))
    )
    assert collect_sorted_rows(records_df.drop("url")) == compute_expected_records(
        PAGES
    )


def test_files_contain_standard_gzipped_warc_records(archive_folder):
    record_ids = set()
    referenced_ids = set()
    count = 0
    for file in (archive_folder / "records").iterdir():
        data = gzip.decompress(file.read_bytes())
        while data:
            raw_headers, data = data.split(b"\r\n\r\n", 1)
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
            length = int(headers["Content-Length"])
            assert (
                raw_headers.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            record_ids.add(headers["WARC-Record-ID"])
            referenced_ids.add(headers.get("WARC-Refers-To"))
            data, count = data[length + 4 :], count + 1
    assert count == len(PAGES) and referenced_ids - record_ids == {None}


def test_lookup_normalizes_urls_and_ignores_unknown_urls(spark, archive):
    urls = [
        "HTTP://www.HOST3.example.org:80/10/?utm_source=x#top",
        "http://a.aaa/",
        "http://z.zzz/",
    ]
    captures_df = archive.captures_of(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    assert collect_sorted_rows(archive.read(captures_df), "page_id", "url") == [
        (10, "https://host3.example.org/10")
    ]


def test_lookup_reads_only_matching_index_blocks(spark, archive):
    keys = ["org,example,host3)/10", "com,example,hot)"]
    blocks_df = archive.index.blocks(
        create_local_df(spark, zip(keys, keys, strict=True), "low string, high string")
    )
    counts = dict(blocks_df.groupBy("low").count().collect())
    assert counts[keys[0]] == 1 and 15 <= counts[keys[1]] <= 20


def test_domain_lookup_matches_only_domain_and_subdomains(archive):
    assert {
        page.page_id for page in archive.captures_under("example.org").collect()
    } == {*range(100), 202}


@pytest.mark.parametrize("pages", [[], PAGES[150:]], ids=["empty", "small payloads"])
def test_small_payloads_are_not_deduplicated(spark, tmp_path, pages):
    pages_df = create_local_df(spark, pages, SCHEMA)
    web_archive = WebArchive.write(pages_df, str(tmp_path), min_revisit_bytes=6)
    assert collect_sorted_rows(
        web_archive.read(web_archive.captures_of(pages_df)).drop("url")
    ) == compute_expected_records(pages, 6)


def test_round_trip_query_returns_metadata_for_all_pages(spark):
    result_df = queries.archive_round_trip(spark, get_data_dir("sf0.01"))
    expected = [
        (*metadata, len(payload))
        for *metadata, payload in compute_expected_records(
            read_input_rows("pages", "page_id", "url", "html")
        )
    ]
    assert (
        collect_sorted_rows(
            result_df,
            "page_id",
            "record_type",
            "refers_to",
            "payload_digest",
            "payload_bytes",
        )
        == expected
    )
