from collections import Counter, defaultdict
from itertools import accumulate, cycle
from unittest import mock

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from casemart.llm.prefix_sums import prefix_sums
from casemart.runtime import create_local_df, materialize
from tests.llm.support import read_input_rows
from tests.support import get_data_dir, sort_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"
ROWS = [
    *((n, "hot", "w " * (1 + n % 40)) for n in range(600)),
    *((n, ["Z", "", "é", None][n % 4], "w w\x0bw " * (n % 9)) for n in range(600, 700)),
    (700, "a tiny one", "w"),
    (701, "wordless", None),
    (702, "wordless", " \n"),
    (703, "long", "w " * 5000),
    *[(704, "Z", "twice over")] * 2,
    (None, "Z", "no id"),
]


def compute_expected_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in weights
                if shares[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan_rows: list[Row], input_rows: list[tuple]) -> None:
    expected = sort_rows(
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in input_rows
    )
    assert (
        sort_rows((row.doc_id, row.source, row.size) for row in plan_rows) == expected
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            source_sizes[source] or 1
        )
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1.001
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_prefix_sums_accumulate_across_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr("id", "id < 490 AS hot", "id % 7 AS value")
    actual = [
        row.before
        for row in prefix_sums(df, "hot", ["id"], "value", "before")
        .orderBy("id")
        .collect()
    ]
    groups = [range(489), range(490, 499)]
    assert actual == [
        total
        for group in groups
        for total in accumulate((n % 7 for n in group), initial=0)
    ]


def test_edge_case_mix_is_independent_of_partitioning(spark, as_if_large):
    documents_df = create_local_df(spark, ROWS, SCHEMA).withColumns(
        dict.fromkeys(["size", "copies", "weight"], F.lit("own"))
    )
    weights_df = assign_cyclic_weights(documents_df, [5, 2, 1])
    plan_df = plan_mix(documents_df, weights_df)
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, ROWS)
    assert collect_sorted_rows(
        plan_mix(documents_df.repartition(3), weights_df)
    ) == sort_rows(plan_rows)

    mixed_df = apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_duplicate_rows_are_sampled_evenly_without_partition_skew(spark, as_if_large):
    rows = [(7, "a", "w w")] * 900 + [(n, "b", "w " * n) for n in range(10, 60)]
    documents_df = create_local_df(
        spark, [(*row, n) for n, row in enumerate(rows)], f"{SCHEMA}, own int"
    )
    range_partitioned_dfs = []

    def materialize_and_capture(df):
        range_partitioned_dfs.append(materialize(df))
        return range_partitioned_dfs[-1]

    with mock.patch("casemart.llm.prefix_sums.materialize", materialize_and_capture):
        plan_df = plan_mix(documents_df, assign_cyclic_weights(documents_df, [5, 2, 1]))
        copy_counts = Counter(
            row.own
            for row in apply_mix(documents_df, plan_df).collect()
            if row.doc_id == 7
        )
    assert [
        df.groupBy("_range").count().filter("count > 300").count()
        for df in range_partitioned_dfs
    ] == [0, 0]
    assert_meets_targets(plan_rows := plan_df.collect(), rows)
    assert len(copy_counts) == 900 and set(copy_counts.values()) == {1, 2}
    assert copy_counts.total() == sum(
        row.copies for row in plan_rows if row.doc_id == 7
    )


def test_sample_varies_with_seed_and_excludes_unweighted_sources(spark):
    documents_df = create_local_df(spark, ROWS, SCHEMA)
    weights_df = create_local_df(spark, [("hot", 1)], "source string, weight int")
    first_sample, second_sample = (
        plan_mix(documents_df, weights_df, 0.2, seed=seed)
        .filter("copies > 0")
        .collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first_sample + second_sample} == {"hot"}
    assert {row.doc_id for row in first_sample} != {row.doc_id for row in second_sample}


def test_empty_input_returns_no_rows(spark):
    documents_df = create_local_df(spark, [], SCHEMA)
    assert (
        apply_mix(
            documents_df,
            plan_mix(documents_df, assign_cyclic_weights(documents_df, [1])),
        ).collect()
        == []
    )


def test_query_meets_source_targets(spark):
    plan_rows = queries.mix_sources(spark, get_data_dir("sf0.01")).collect()
    assert_meets_targets(
        plan_rows, read_input_rows("documents", "doc_id", "source", "text")
    )
