"""Test the physical plan properties that determine performance on large inputs."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from casemart.model import REPORTS
from casemart.operators.reports import star_reports
from casemart.operators.reviews import admitted, find_already_loaded_ids, validate_load
from casemart.operators.star import add_surrogate_keys
from casemart.plans import bronze, silver
from casemart.plans.warehouse import Warehouse
from casemart.queries import checks, estimates, outcomes, text
from casemart.sources.datasets import read_dataset, read_history
from casemart.streaming.totals import LiveOutcomeCounts
from tests.support import assert_same_rows


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def star(spark, odd_folder, word_list, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    bronze.append_rows(warehouse, read_history(spark, odd_folder), 0, word_list)
    silver.rebuild_star(warehouse)
    return warehouse


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""

    def collect_exchange_columns(node) -> list[set[str]]:
        node_columns = (
            [set(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        children = node.children()
        return node_columns + [
            columns
            for i in range(children.size())
            for columns in collect_exchange_columns(children.apply(i))
        ]

    root = df._jdf.queryExecution().executedPlan()
    return collect_exchange_columns(
        root.executedPlan() if root.nodeName() == "AdaptiveSparkPlan" else root
    )


def test_enrichment_uses_no_shuffle_or_python_udf(spark, plan, odd_folder, word_list):
    plan_text = plan(word_list(read_history(spark, odd_folder)))
    assert count_shuffles(plan_text) == 0 and "Python" not in plan_text


def test_fact_table_load_does_not_shuffle_text(spark, plan, star, odd_folder):
    load_df = read_dataset(spark, odd_folder, "review_deltas")
    validated_df = validate_load(
        load_df, find_already_loaded_ids(load_df, star.fact.read())
    )
    assert (
        count_shuffles(plan(add_surrogate_keys(admitted(validated_df), star.members())))
        == 0
    )


def test_large_load_shuffles_text_once_across_reject_and_fact_writes(
    spark, warehouse, odd_folder, as_if_large
):
    bronze.append_rows(warehouse, read_history(spark, odd_folder), 0)
    silver.process_missing_loads(warehouse)
    bronze.append_rows(warehouse, read_dataset(spark, odd_folder, "review_deltas"), 1)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        silver.process_missing_loads(warehouse)
    shuffled_columns = [
        columns
        for call in write_spy.call_args_list
        for columns in get_shuffled_columns(call.args[0]._df)
    ]
    assert sum("findings" in columns for columns in shuffled_columns) == 1


def test_reports_share_one_shuffle_and_prune_text_columns(plan, star):
    plan_text = plan(star_reports(star.fact.read(), star.members(), REPORTS))
    assert (
        count_shuffles(plan_text) == 1
        and "findings" not in plan_text
        and "summary" not in plan_text
    )


def test_reports_are_unchanged_with_broadcast_joins_disabled(plan, configure, star):
    expected = star_reports(star.fact.read(), star.members(), REPORTS).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    reports_df = star_reports(star.fact.read(), star.members(), REPORTS)
    assert "Broadcast" not in plan(reports_df)
    assert_same_rows(reports_df.collect(), expected)


def test_small_batch_pushes_id_filter_down_to_ledger_scan(
    spark, plan, odd_folder, tmp_path
):
    counts = LiveOutcomeCounts(spark, str(tmp_path))
    counts.seed(read_history(spark, odd_folder))
    plan_text = plan(
        counts.entries_for(read_dataset(spark, odd_folder, "review_deltas"))
    )
    assert re.search(r"/ledger/[^\n]*PushedFilters: \[In\(reference_id", plan_text)


@pytest.mark.parametrize(
    "job",
    [text.text_sentiment, outcomes.outcome_terms, estimates.approx_sentiment_quantiles],
)
def test_findings_are_tokenized_once(spark, plan, configure, odd_folder, job):
    configure("spark.sql.files.openCostInBytes", "1")
    tokenize_pattern = r"regexp_extract_all\(lower\((?:coalesce\()?(?:findings|_text)"
    assert len(re.findall(tokenize_pattern, plan(job(spark, odd_folder)))) == 1


@pytest.mark.parametrize("job", [outcomes.overturn_hotspots])
def test_rankings_apply_window_group_limit_before_shuffle(spark, plan, odd_folder, job):
    assert re.search(r"WindowGroupLimit [^\n]* Partial", plan(job(spark, odd_folder)))


@pytest.mark.parametrize(
    "job",
    [
        checks.check_null_keys,
        checks.resent_review_changes,
        checks.late_arrival_restatement,
        outcomes.outcome_terms,
    ],
)
def test_unbounded_tables_are_not_broadcast_above_threshold(
    spark, plan, as_if_large, odd_folder, job
):
    assert not re.search("Broadcast|Cartesian", plan(job(spark, odd_folder)))
