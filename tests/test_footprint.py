"""Test the shuffle volume and storage footprint of loads, index builds and searches."""

import math
import random
import re
from collections import Counter
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from casemart.plans.loads import load_rows, roll_back_load
from casemart.runtime import create_local_df
from casemart.search import index as index_module
from casemart.search.batch import SearchBatch
from casemart.search.index import SearchIndex
from casemart.search.postings import build_posting_lists, invert_by_term
from casemart.search.ranking import count_matches, search
from tests.support import make_reviews, collect_sorted_rows


def generate_random_texts(count: int) -> list[str]:
    """Generate texts from a synthetic vocabulary, with occasional repeated words."""
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(500)]
    return [
        " ".join(rng.choices(vocabulary, k=rng.randrange(20, 120)))
        for _ in range(count)
    ]


def get_column_chunk_metadata(
    df: DataFrame, column: str
) -> list[pq.ColumnChunkMetaData]:
    """Return the chunk metadata for ``column`` from every row group in the Parquet files that ``df`` reads."""
    footers = [pq.read_metadata(urlparse(path).path) for path in df.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    return [chunk for chunk in chunks if chunk.path_in_schema.endswith(column)]


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum ``metric`` over the physical plan nodes whose name starts with ``node_prefix``.

    ``df`` must already have been collected with adaptive query execution disabled.
    """

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_findings_remain_zstd_compressed_after_rollback(spark, warehouse, word_list):
    load_rows(
        warehouse, {1: make_reviews(spark, {}), 2: make_reviews(spark, {})}, word_list
    )
    roll_back_load(warehouse, 1)
    assert collect_sorted_rows(warehouse.fact.read(), "load_no", "reference_id") == [
        (2, "R-0")
    ]
    for table in (warehouse.raw, warehouse.fact):
        assert {
            chunk.compression
            for chunk in get_column_chunk_metadata(table.read(), "findings")
        } == {"ZSTD"}


def test_count_matches_does_not_shuffle_one_row_per_match(spark, configure, tmp_path):
    row_ids = [*range(-300, 300), -(2**63), 2**63 - 1, None]
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_reviews(
            spark, *({"row_id": row_id, "findings": "knee pain"} for row_id in row_ids)
        )
    )
    index.add(
        make_reviews(
            spark, {"findings": "knee"}, {"findings": "pain"}, {"findings": "knee pain"}
        ),
        1,
    )
    queries = enumerate(["knee pain", "knee AND pain", "knee", "hip"])
    configure("spark.sql.adaptive.enabled", "false")
    counts_df = count_matches(
        index,
        SearchBatch(
            create_local_df(spark, queries, "search_id bigint, query_text string")
        ),
        1,
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 606, 3),
        (1, 604, 1),
        (2, 605, 2),
        (3, 0, 0),
    ]
    assert sum_plan_metric(counts_df, "Exchange", "shuffleRecordsWritten") < 700


def test_documents_are_written_without_shuffle_or_sort_and_fetch_prunes_row_groups(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(index_module, "DOCUMENTS_PER_BUCKET", 50_000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    unsorted_df = spark.range(100_003, numPartitions=2).selectExpr(
        "id * 7919 % 100003 AS row_id"
    )
    index = SearchIndex(spark, str(tmp_path), attributes=())
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        index.build(
            unsorted_df.selectExpr(
                "row_id", "concat('case ', row_id % 100) AS findings"
            )
        )
    (documents_df,) = [
        call.args[0]._df
        for call in write_spy.call_args_list
        if "/documents/" in call.args[1]
    ]
    assert not re.search(
        "Exchange|Sort", documents_df._jdf.queryExecution().executedPlan().toString()
    )

    hit_df = index.fetch(
        create_local_df(spark, [(50_042, 0)], "row_id bigint, segment int"),
        ["findings"],
    )
    assert collect_sorted_rows(hit_df) == [(50_042, 0, "case 42")]
    assert (
        sum_plan_metric(hit_df, "Scan parquet", "numOutputRows")
        <= index_module.DOCUMENTS_PER_ROW_GROUP
    )


def test_norms_compress_to_about_one_byte_per_posting_and_preserve_precision(
    spark, configure, tmp_path
):
    configure("spark.sql.files.openCostInBytes", "1")
    texts = [*generate_random_texts(3_000), "once", "again " * 10_000]
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_reviews(spark, *({"findings": text} for text in texts)).coalesce(1)
    )
    postings_df = index.postings().entries()
    expected_norms = [
        math.hypot(*(1 + math.log(tf) for tf in Counter(text.split()).values()))
        for text in texts
    ]
    stored_rows = (
        postings_df.select("row_id", "norm").distinct().orderBy("row_id").collect()
    )
    assert [row.norm for row in stored_rows] == pytest.approx(
        expected_norms, rel=1e-13, abs=0
    )
    assert (
        sum(
            chunk.total_compressed_size
            for chunk in get_column_chunk_metadata(postings_df, "norm")
        )
        < 1.1 * postings_df.count()
    )


def test_search_rejects_index_with_legacy_norm_schema(spark, monkeypatch, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    original_schema = index_module.list_schema
    with monkeypatch.context() as patch:
        patch.setattr(
            index_module,
            "list_schema",
            lambda names: original_schema(names).replace("surplus_norm", "norm"),
        )
        index.build(make_reviews(spark, {}))
    with pytest.raises(Exception, match="Build it again"):
        search(index, "heart").collect()


def test_shuffle_writes_under_two_bytes_per_posting(spark, configure):
    configure("spark.sql.files.openCostInBytes", "1")
    configure("spark.sql.adaptive.enabled", "false")
    reviews_df = make_reviews(
        spark,
        *({"findings": text} for text in [None, "?", *generate_random_texts(2_000)]),
    ).coalesce(1)
    shuffled_df = invert_by_term(reviews_df, "findings", (), groups=4, pieces=2)
    unshuffled_df = build_posting_lists(reviews_df, "findings", ())
    posting_lists = shuffled_df.collect()
    assert sorted(posting_lists) == sorted(unshuffled_df.collect())
    assert sum_plan_metric(shuffled_df, "Exchange", "shuffleBytesWritten") < 2 * sum(
        len(row.postings or ()) for row in posting_lists
    )


def test_shuffle_fan_out_per_document_does_not_grow_with_segment_size(
    spark, monkeypatch, tmp_path, as_if_large
):
    monkeypatch.setattr(index_module, "DOCUMENTS_PER_BUCKET", 3)
    index = SearchIndex(spark, str(tmp_path))
    with mock.patch.object(
        index_module, "invert_by_term", side_effect=invert_by_term
    ) as invert_spy:
        for size in (5, 300):
            index.build(make_reviews(spark, *[{}] * size))
            assert (
                index.postings(["heart"]).entries({"report_year": "2016"}).count()
                == size
            )
    assert [call.args[3] for call in invert_spy.call_args_list] == [4, 4]
