"""Test warehouse builds from CSV, incremental loads and failure recovery. The reviews are synthetic."""

from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from casemart.model import DATE, DIAGNOSIS, REVIEW, YEAR_DETERMINATION
from casemart.operators import quality
from casemart.operators.enrichment import TextModel
from casemart.operators.reviews import admitted, filter_rejected_rows, validate_loads
from casemart.plans import bronze, gold, publication, silver
from casemart.plans.loads import (
    build_warehouse,
    process_pending_loads,
    load_files,
    load_rows,
    retry_enrichment,
    roll_back_load,
)
from casemart.plans.warehouse import Warehouse
from casemart.sources.datasets import split_loads
from tests.support import (
    DELTA_CSV,
    HISTORY_CSV,
    Interrupted,
    interrupt_write,
    make_reviews,
    collect_sorted_rows,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "history.csv").write_text(HISTORY_CSV)
    return folder


def collect_table_rows(warehouse: Warehouse) -> dict:
    tables = warehouse.star_tables() | warehouse.report_tables()
    tables |= {
        name: getattr(warehouse, name).read()
        for name in ("files", "quarantine", "rejects")
    }
    return {name: collect_sorted_rows(df.drop("row_id")) for name, df in tables.items()}


@pytest.fixture(scope="module")
def loaded(spark, word_list, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded with the historical file and one delta file."""
    folder = tmp_path_factory.mktemp("landing")
    (folder / "history.csv").write_text(HISTORY_CSV)
    warehouse = build_warehouse(
        spark, str(folder), str(tmp_path_factory.mktemp("warehouse")), word_list
    )
    (folder / "delta.csv").write_text(DELTA_CSV)
    assert load_files(warehouse, str(folder), word_list) == 1
    return warehouse


def test_dimensions_are_cleaned_before_deduplication_and_keys_continue_across_loads(
    loaded,
):
    assert collect_sorted_rows(loaded.dimensions[DIAGNOSIS].read()) == [
        (100, "Cardiac", "Failure", 0),
        (105, "Cardiac", "Unspecified", 0),
        (110, "Ortho", "", 0),
        (115, "Ortho", "Knee", 0),
        (120, "Neuro", "Spine", 1),
        (125, "Ortho", "Unspecified", 1),
    ]
    assert collect_sorted_rows(
        loaded.dimensions[DATE].read(),
        "date_sk",
        "report_year",
        "decade",
        "four_year_bin",
    ) == [
        (1, 2000, 2000, "1997-2000"),
        (2, 2001, 2000, "2001-2004"),
        (3, 2005, 2000, "2005-2008"),
        (4, 2016, 2010, "2013-2016"),
        (5, 2018, 2010, "2017-2020"),
    ]


def test_every_record_is_loaded_rejected_or_quarantined(loaded):
    facts = collect_sorted_rows(loaded.star("reference_id", "determination"))
    assert [reference_id for reference_id, _ in facts] == [
        "MN-1",
        "MN-2",
        "MN-3",
        "MN-4",
        "MN-6",
        "MN-6",
        "SAM-1",
        "SAM-2",
    ]
    assert ("MN-1", "Overturned") in facts
    assert set(
        collect_sorted_rows(loaded.rejects.read(), "reference_id", "reason")
    ) == {
        ("MN-5", "null_year"),
        ("MN-1", "already_loaded"),
        (None, "null_id"),
    }
    assert collect_sorted_rows(loaded.quarantine.read()) == [
        ("delta.csv", "SAM-3,2018,cut short", 1)
    ]
    assert loaded.raw.read().count() == 11


def test_reports_count_all_facts_and_average_only_non_null_scores(loaded):
    report = {
        row[:2]: row[2:] for row in loaded.reports[YEAR_DETERMINATION].read().collect()
    }
    assert report[2001, "Upheld"] == (1, None)
    assert report[2005, "Overturned"] == (2, pytest.approx(3 / 24**0.5))
    assert collect_sorted_rows(
        loaded.audits.read().filter("report = 'year_determination'")
    ) == [
        ("year_determination", 0, None, 5, 6, 6, 0),
        ("year_determination", 5, 6, 6, 8, 8, 1),
    ]


def test_build_stores_quality_checks_and_preserves_referential_integrity(loaded):
    metrics = dict(collect_sorted_rows(loaded.checks.read(), "subject", "value"))
    assert (
        metrics.items()
        >= {
            "total_records": 7,
            "duplicates": 1,
            "fact": 6,
            "dim_date": 4,
            "NULL Date_SK": 0,
        }.items()
    )
    duplicates_df = quality.find_duplicate_keys(loaded.fact.read(), loaded.members())
    assert collect_sorted_rows(duplicates_df) == [
        ("fact", "reference_id", "MN-6", None, 2)
    ]
    assert set(
        collect_sorted_rows(
            quality.find_orphan_keys(loaded.fact.read(), loaded.members()),
            "orphan_rows",
        )
    ) == {(0,)}


def test_load_updates_search_index(loaded):
    assert collect_sorted_rows(
        loaded.index.vocabulary().filter("term = 'surgery'")
    ) == [("surgery", 3, 1, 3)]


def test_star_schema_can_be_read_as_of_earlier_load(loaded):
    assert loaded.star("reference_id", "decade", through=0).count() == 6


def test_reloading_processed_files_is_a_no_op(warehouse, word_list, landing):
    assert load_files(warehouse, str(landing), word_list) == 0
    paths_before = set(Path(warehouse.root).rglob("*"))
    assert load_files(warehouse, str(landing), word_list) is None
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_rebuild_replaces_every_table(spark, warehouse, word_list, landing, tmp_path):
    load_rows(
        warehouse, {4: make_reviews(spark, {"diagnosis_category": "Old"})}, word_list
    )
    bronze.build_index(warehouse)
    publication.publish(warehouse)
    rebuilt = build_warehouse(spark, str(landing), warehouse.root, word_list)
    fresh = build_warehouse(spark, str(landing), str(tmp_path / "fresh"), word_list)
    assert collect_table_rows(rebuilt) == collect_table_rows(fresh)
    assert collect_sorted_rows(rebuilt.index.vocabulary()) == collect_sorted_rows(
        fresh.index.vocabulary()
    )
    assert rebuilt.audits.parts() == [0]
    assert_published_matches_stored(rebuilt)


@pytest.mark.parametrize(
    "table",
    [
        "files",
        "raw",
        "quarantine",
        "dim_patient",
        "rejects",
        "fact",
        "year_determination",
        "audits",
    ],
)
def test_resumed_load_matches_uninterrupted_load(
    spark, warehouse, word_list, landing, loaded, table
):
    load_files(warehouse, str(landing), word_list)
    (landing / "delta.csv").write_text(DELTA_CSV)
    with interrupt_write(table), pytest.raises(Interrupted):
        load_files(warehouse, str(landing), word_list)

    restarted = Warehouse(spark, warehouse.root)
    load_files(restarted, str(landing), word_list)
    assert collect_table_rows(restarted) == collect_table_rows(loaded)
    assert collect_sorted_rows(restarted.audits.read()) == collect_sorted_rows(
        loaded.audits.read()
    )


def test_incomplete_load_with_missing_files_blocks_new_files(
    warehouse, landing, tmp_path
):
    with interrupt_write("raw"), pytest.raises(Interrupted):
        bronze.append_files(warehouse, str(landing))
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "delta.csv").write_text(DELTA_CSV)
    with pytest.raises(FileNotFoundError, match="history.csv"):
        bronze.append_files(warehouse, str(tmp_path / "other"))


def test_interrupted_rebuild_blocks_further_loads(
    spark, warehouse, word_list, landing, tmp_path
):
    load_rows(warehouse, {0: make_reviews(spark, {})}, word_list)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError, match="nothing was replaced"):
        build_warehouse(spark, str(tmp_path / "empty"), warehouse.root, word_list)
    with interrupt_write("dim_date"), pytest.raises(Interrupted):
        build_warehouse(spark, str(landing), warehouse.root, word_list)
    with pytest.raises(ValueError, match="Build it again"):
        load_files(warehouse, str(landing), word_list)


def assert_published_matches_stored(warehouse: Warehouse) -> None:
    stored_tables = warehouse.star_tables() | warehouse.report_tables()
    reader_session = warehouse.spark.newSession()
    for name, path in publication.published_paths(warehouse).items():
        published_df = reader_session.read.parquet(path)
        assert published_df.dtypes == stored_tables[
            name
        ].dtypes and collect_sorted_rows(published_df) == collect_sorted_rows(
            stored_tables[name]
        )


def test_enrichment_retry_rewrites_only_pending_rows_and_updates_every_layer(
    spark, warehouse
):
    def list_data_files() -> set[Path]:
        return {
            file
            for name in ("bronze/raw", "silver/fact")
            for file in Path(warehouse.root, name).rglob("part-*")
        }

    def create_stub_model(*known_texts: str) -> TextModel:
        return TextModel(lambda text: (known_texts.index(text) / 2, ""))

    findings = [{"findings": text} for text in ("easy", "hard", "harder")]
    load_rows(
        warehouse,
        {0: make_reviews(spark, *findings), 1: make_reviews(spark, findings[0])},
        create_stub_model("easy"),
    )
    publication.publish(warehouse)
    keys_before = collect_sorted_rows(
        warehouse.fact.read().drop("sentiment", "summary")
    )
    files_before = list_data_files()
    assert (
        retry_enrichment(warehouse, create_stub_model()) == []
        and list_data_files() == files_before
    )

    assert retry_enrichment(warehouse, create_stub_model("", "hard")) == [0]
    assert retry_enrichment(warehouse, create_stub_model("", "", "harder")) == [0]
    assert ("easy",) not in collect_sorted_rows(
        spark.read.parquet(*map(str, list_data_files() - files_before)), "findings"
    )
    assert (
        collect_sorted_rows(warehouse.fact.read().drop("sentiment", "summary"))
        == keys_before
    )
    assert collect_sorted_rows(warehouse.reports[YEAR_DETERMINATION].read()) == [
        (2016, "Upheld", 3, 0.5)
    ]
    attempts = collect_sorted_rows(
        bronze.enrichment_status(warehouse), "findings", "attempts"
    )
    assert dict(attempts) == {"easy": 0, "hard": 2, "harder": 3}
    assert_published_matches_stored(warehouse)


def test_backlog_is_indexed_even_if_star_schema_load_fails(spark, warehouse, word_list):
    loads = {n: make_reviews(spark, {"reference_id": f"R-{n}"}) for n in range(3)}
    bronze.append_rows(warehouse, loads[0], 0)
    bronze.build_index(warehouse)
    with interrupt_write("fact"), pytest.raises(Interrupted):
        load_rows(warehouse, loads, word_list)
    assert warehouse.index.segments() == [0, 1, 2] and not warehouse.audits.parts()

    process_pending_loads(warehouse)
    assert warehouse.audits.parts() == [0, 1, 2]
    assert collect_sorted_rows(
        warehouse.index.vocabulary().filter("term = 'heart'")
    ) == [("heart", 3, 2, 3)]


def test_resumed_rollback_leaves_only_facts_from_other_loads(
    spark, warehouse, word_list
):
    bad_review = {
        "reference_id": "X",
        "findings": "Mistaken.",
        "diagnosis_category": "Odd",
    }
    rejected_reviews = [
        {"reference_id": "X"},
        {"reference_id": "X", "report_year": None},
    ]
    overrides_by_load = [[{}], [bad_review, {"reference_id": None}], rejected_reviews]
    load_rows(
        warehouse,
        {
            n: make_reviews(spark, *overrides)
            for n, overrides in enumerate(overrides_by_load)
        },
        word_list,
    )
    bronze.build_index(warehouse)
    publication.publish(warehouse)
    dimension_rows = collect_sorted_rows(warehouse.dimensions[DIAGNOSIS].read())

    with interrupt_write("fact"), pytest.raises(Interrupted):
        roll_back_load(warehouse, 1)
    roll_back_load(warehouse, 1)
    enriched_facts_df = warehouse.fact.read().dropna(subset="sentiment")
    assert collect_sorted_rows(enriched_facts_df, "load_no", "reference_id") == [
        (0, "R-0"),
        (2, "X"),
    ]
    assert collect_sorted_rows(warehouse.rejects.read(), "load_no", "reason") == [
        (2, "null_year")
    ]
    assert (
        warehouse.raw.read_part(1).isEmpty()
        and warehouse.index.vocabulary().filter("term = 'mistaken'").isEmpty()
    )
    assert collect_sorted_rows(warehouse.dimensions[DIAGNOSIS].read()) == dimension_rows
    assert_published_matches_stored(warehouse)

    versions = [
        table.versions() for table in (warehouse.raw, warehouse.fact, warehouse.rejects)
    ]
    roll_back_load(warehouse, 1)
    assert [
        table.versions() for table in (warehouse.raw, warehouse.fact, warehouse.rejects)
    ] == versions
    with pytest.raises(ValueError, match="no load 9"):
        roll_back_load(warehouse, 9)


def test_out_of_order_load_is_rejected(spark, warehouse):
    bronze.append_rows(warehouse, make_reviews(spark, {}), 2)
    with pytest.raises(ValueError, match="too late"):
        bronze.append_rows(warehouse, make_reviews(spark, {}), 1)


def test_reports_with_missing_facts_fail_reconciliation_and_are_not_published(
    spark, warehouse, word_list
):
    load_rows(
        warehouse,
        {0: make_reviews(spark, {}, {"determination": "Overturned"})},
        word_list,
    )
    warehouse.dimensions[REVIEW].replace(warehouse.dimensions[REVIEW].read().limit(1))
    with pytest.raises(gold.ReportMismatchError):
        gold.build(warehouse)
    assert warehouse.reports[YEAR_DETERMINATION].read().count() == 2


review = st.fixed_dictionaries(
    {
        "load_no": st.sampled_from([0, 1, 5]),
        "reference_id": st.sampled_from([None, "a", "A", "b", "c", "d", "e"]),
        "report_year": st.sampled_from([None, "x", "999", "2016", " 2016"]),
        "diagnosis_category": st.sampled_from(
            [None, "Unspecified", " ", "b", " b", "B", "c", "d"]
        ),
    }
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.lists(review, min_size=15, max_size=25))
def test_incremental_loads_match_full_rebuild(
    spark, as_if_large, tmp_path_factory, overrides
):
    reviews_df = make_reviews(spark, *overrides)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    dimension_rows = set()
    for load_no, load_df in split_loads(reviews_df).items():
        bronze.append_rows(warehouse, load_df, load_no)
        silver.process_missing_loads(warehouse)
        assert dimension_rows <= (
            dimension_rows := set(
                collect_sorted_rows(warehouse.dimensions[DIAGNOSIS].read())
            )
        )

    validated_df = validate_loads(reviews_df)
    columns = ("row_id", "load_no", "report_year", "diagnosis_category")
    assert collect_sorted_rows(warehouse.star(*columns)) == collect_sorted_rows(
        admitted(validated_df), *columns
    )
    assert collect_sorted_rows(
        warehouse.rejects.read(), "row_id", "reason"
    ) == collect_sorted_rows(filter_rejected_rows(validated_df), "row_id", "reason")
    assert sorted(key for key, *_ in dimension_rows) == [
        100 + 5 * n for n in range(len(dimension_rows))
    ]

    facts = collect_sorted_rows(warehouse.fact.read())
    silver.rebuild_star(warehouse)
    assert collect_sorted_rows(warehouse.fact.read()) == facts
