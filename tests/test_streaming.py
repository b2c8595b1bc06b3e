"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and failures."""

import os
import shutil
import time
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemart.queries import streams_sql
from casemart.queries.inputs import saved_searches
from casemart.search.batch import SAVED_FILTERS, SearchBatch
from casemart.search.index import SearchIndex
from casemart.sources import tables
from casemart.sources.datasets import (
    SCHEMAS,
    read_dataset,
    read_history,
    stream_dataset,
)
from casemart.streaming import triggers
from casemart.streaming.ingest import start_ingest
from casemart.streaming.reviews import (
    enriched_reviews,
    search_alerts,
    start_index_refresh,
)
from casemart.streaming.totals import ArrivalMonitor, LiveOutcomeCounts
from tests.support import (
    DELTA_CSV,
    HISTORY_CSV,
    assert_matches_sql,
    interrupt_write,
    collect_sorted_rows,
)

# Loads arrive out of order, and each load is split across two batches.
BATCH_FILTERS = [
    "load_no = 7 AND row_id < 60",
    "load_no = 2 AND row_id < 60",
    "row_id >= 60",
]
ENRICHED_COLUMNS = ["row_id", "load_no", "reference_id", "sentiment", "summary"]
SECONDS_PER_DAY = 24 * 60 * 60


@pytest.fixture
def feed(spark, odd_folder, tmp_path, monkeypatch) -> Callable:
    """Stream the input batches. Every batch except the first fails once, just after writing to ``crash_at``."""
    monkeypatch.setattr(tables, "PARTS_PER_PACK", 2)

    def run_batches(
        start_query: Callable[[DataFrame], StreamingQuery], crash_at: str
    ) -> DataFrame:
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch_filter in enumerate(BATCH_FILTERS):
            read_dataset(spark, odd_folder, "review_deltas").filter(
                batch_filter
            ).write.mode("append").parquet(input_dir)
            stream_df = spark.readStream.schema(SCHEMAS["review_deltas"]).parquet(
                input_dir
            )
            if batch_index:
                with interrupt_write(crash_at, after=True), pytest.raises(
                    StreamingQueryException, match="Interrupted"
                ):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()
        return stream_df

    return run_batches


def test_each_review_is_enriched_once(feed, word_list, odd_folder, tmp_path):
    create_sink = partial(
        enriched_reviews, enricher=word_list, path=f"{tmp_path}/enriched"
    )
    stream_df = feed(lambda df: create_sink(df).start(None), "rows")
    assert_matches_sql(
        create_sink(stream_df).read().select(*ENRICHED_COLUMNS),
        streams_sql.STREAM_ENRICH,
        odd_folder,
    )


def test_search_alerts_are_not_duplicated(spark, feed, odd_folder, tmp_path):
    create_sink = partial(
        search_alerts,
        searches=saved_searches(spark, odd_folder),
        path=f"{tmp_path}/alerts",
    )
    stream_df = feed(lambda df: create_sink(df).start(None), "rows")
    assert_matches_sql(
        create_sink(stream_df).read(), streams_sql.STREAM_SEARCH_ALERTS, odd_folder
    )


@pytest.mark.parametrize("max_inline_terms", [1, 2_000])
def test_search_matching_and_lexicon_enrichment_are_stateless(
    spark, word_list, odd_folder, tmp_path, max_inline_terms
):
    searches = SearchBatch(
        read_dataset(spark, odd_folder, "saved_searches"),
        SAVED_FILTERS,
        max_inline_terms,
    )
    stream_df, batch_df = (
        read(spark, odd_folder, "review_deltas")
        for read in (stream_dataset, read_dataset)
    )
    writer = searches.matches(word_list(stream_df)).writeStream.option(
        "path", f"{tmp_path}/rows"
    )
    triggers.start(writer, f"{tmp_path}/checkpoint", None).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rows")
    ) == collect_sorted_rows(searches.matches(word_list(batch_df)))


@pytest.mark.parametrize("crash_at", ["ledger", "report"])
def test_late_arriving_earlier_load_takes_precedence_for_duplicate_ids(
    spark, feed, odd_folder, tmp_path, crash_at
):
    counts = LiveOutcomeCounts(spark, f"{tmp_path}/live")
    counts.seed(read_history(spark, odd_folder))
    feed(lambda df: counts.start(df, None), crash_at)
    assert_matches_sql(counts.read(), streams_sql.STREAM_GOLD_TOTALS, odd_folder)


def test_late_rows_are_counted_in_their_utc_hour(
    spark, feed, configure, odd_folder, tmp_path
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    monitor = ArrivalMonitor(spark, f"{tmp_path}/arrivals")
    feed(lambda df: monitor.start(df, None), "counts")
    assert_matches_sql(monitor.read(), streams_sql.STREAM_ARRIVAL_MONITOR, odd_folder)


def test_month_old_files_are_counted_once_in_bounded_batches(
    spark, odd_folder, tmp_path
):
    input_dir = tmp_path / "review_deltas.parquet"
    monitor = ArrivalMonitor(spark, f"{tmp_path}/arrivals")
    input_dir.mkdir()
    for file_ages in ([0], [30, 31]):
        for days_old in file_ages:
            file_path = shutil.copyfile(
                f"{odd_folder}/review_deltas.parquet", input_dir / f"{days_old}.parquet"
            )
            os.utime(file_path, (time.time() - days_old * SECONDS_PER_DAY,) * 2)
        query = monitor.start(
            stream_dataset(spark, str(tmp_path), "review_deltas", max_batch_bytes=1),
            None,
        )
        query.awaitTermination()
        assert len(query.recentProgress) == len(file_ages)
    assert (
        monitor.read().groupBy().sum("num_rows").first()[0]
        == spark.read.parquet(str(input_dir)).count()
    )


def test_running_index_refresh_picks_up_new_reviews(spark, odd_folder, tmp_path):
    deltas_df = read_dataset(spark, odd_folder, "review_deltas")
    index = SearchIndex(spark, f"{tmp_path}/index")
    deltas_df.limit(0).write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(deltas_df.schema).parquet(f"{tmp_path}/inbox")
    with pytest.raises(ValueError, match="Build the index"):
        start_index_refresh(stream_df, index, f"{tmp_path}/checkpoint")

    index.build(read_history(spark, odd_folder))
    query = start_index_refresh(
        stream_df, index, f"{tmp_path}/checkpoint", freshness="1 second"
    )
    try:
        deltas_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(index.vocabulary(), streams_sql.SEARCH_INDEX_REFRESH, odd_folder)


def test_ingest_handles_backlog_crash_duplicate_file_and_late_file(
    warehouse, word_list, tmp_path
):
    def upload(load_no: int, name: str, content: str, days_old: int = 0) -> None:
        folder = tmp_path / "landing" / f"load_no={load_no}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
        os.utime(folder / name, (time.time() - days_old * SECONDS_PER_DAY,) * 2)

    def run_ingest() -> None:
        start_ingest(
            warehouse, f"{tmp_path}/landing", word_list, f"{tmp_path}/checkpoint", None
        ).awaitTermination()

    upload(10, "delta.csv", DELTA_CSV)
    upload(9, "history.csv", HISTORY_CSV)
    with interrupt_write("quarantine"), pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        run_ingest()
    run_ingest()
    upload(10, "history.csv", HISTORY_CSV)
    upload(10, "straggler.csv", DELTA_CSV.replace("SAM-1", "SAM-9"), days_old=30)
    run_ingest()

    assert dict(warehouse.raw.read().groupBy("load_no").count().collect()) == {
        9: 7,
        10: 4,
        11: 4,
    }
    assert dict(warehouse.fact.read().groupBy("load_no").count().collect()) == {
        9: 6,
        10: 2,
        11: 1,
    }
    assert set(
        collect_sorted_rows(
            warehouse.audits.read_part(11), "reviews_before", "reviews_after"
        )
    ) == {(8, 9)}
