"""Test lookup joins, row numbering and data quality checks, including the plans used for large inputs."""

import pytest
from pyspark.sql import functions as F

from casemart.functions.cleaning import clean_key, parse_year
from casemart.functions.membership import filter_array_by_values, is_in
from casemart.functions.periods import year_periods
from casemart.model import DATE, PATIENT, Dimension
from casemart.operators import quality
from casemart.operators.lookup import lookup_join, lookup_join_all
from casemart.operators.ordering import number_rows, top_per_group
from casemart.operators.outcomes import masked_outcome_counts
from casemart.operators.star import add_surrogate_keys, find_new_members
from casemart.runtime import create_local_df
from tests.support import collect_sorted_rows


def evaluate_column(spark, column, values, data_type="string") -> list:
    return [
        result
        for (result,) in create_local_df(
            spark, [(v,) for v in values], f"value {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_clean_key_trims_only_spaces(spark):
    assert evaluate_column(spark, clean_key("value"), [None, " a ", "  ", "\ta "]) == [
        "Unspecified",
        "a",
        "",
        "\ta ",
    ]


def test_parse_year_accepts_only_ascii_digits(spark):
    assert evaluate_column(
        spark, parse_year("value"), [" 02016 ", "0", "999999999"]
    ) == [2016, 0, 999999999]
    invalid = [
        None,
        "",
        "+1",
        "-1",
        "2016.0",
        "2016\n",
        "\t2016",
        "20 16",
        "２０１６",
        "1234567890",
    ]
    assert evaluate_column(spark, parse_year("value"), invalid) == [None] * len(invalid)


def test_year_bins_extend_before_origin_year(spark):
    labels = evaluate_column(
        spark,
        year_periods("value")["four_year_bin"],
        [0, 2000, 2001, 2004, 2005],
        "int",
    )
    assert labels == ["-3-0", "1997-2000", "2001-2004", "2001-2004", "2005-2008"]


def test_membership_functions_treat_special_characters_as_literals(spark):
    values = ["", "plain", "it's", "\\", "') OR ('a' = 'a", "${spark.app.name}", "é😀"]
    assert evaluate_column(spark, is_in("value", values), [*values, "other"]) == [
        True
    ] * len(values) + [False]
    assert evaluate_column(
        spark,
        filter_array_by_values("value", values),
        [["x", "it's", "it's"]],
        "array<string>",
    ) == [["it's", "it's"]]
    assert evaluate_column(spark, is_in("value", []), ["a"]) == [False]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_joins(spark, as_if_large, how):
    df = spark.range(300).selectExpr(
        "id AS row_id", "nullif(id % 7, 3) AS a", "nullif(id % 5, 1) AS b"
    )
    lookup_a_df = spark.range(9).selectExpr("id % 6 AS a", "id AS from_a")
    lookup_b_df = spark.range(4).selectExpr("id AS b", "-id AS from_b")
    expected_df = df.join(lookup_a_df, "a", how).join(lookup_b_df, "b", how)
    assert collect_sorted_rows(
        lookup_join_all(df, [(lookup_a_df, ["a"]), (lookup_b_df, ["b"])], how),
        *expected_df.columns,
    ) == collect_sorted_rows(expected_df)


def test_lookup_join_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(20_000).selectExpr(
        "id AS row_id", "if(id % 2 = 0, -1, id) AS key"
    )
    joined_df = lookup_join(skewed_df, spark.range(-1, 20_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    words = [f"{n * 7919 % 1000}{'é😀￮'[n % 3]}" for n in range(3000)]
    numbered_df = number_rows(
        create_local_df(spark, [(word,) for word in words], "word string"), ["word"]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {
        word: n for n, word in enumerate(sorted(words), 1)
    }


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_rows_per_group(spark, as_if_large, limit):
    top_df = top_per_group(
        spark.range(6_000).selectExpr("id % 2 AS kind", "id"),
        ["kind"],
        [F.desc("id")],
        limit,
    )
    assert set(collect_sorted_rows(top_df)) == {
        (kind, 6_000 + kind - 2 * n, n) for kind in (0, 1) for n in range(1, limit + 1)
    }


def test_assigns_surrogate_keys_for_custom_dimension(spark):
    place_dim = Dimension(
        "place", ("country", "state", "city"), first_key=10, key_step=10
    )
    schema = "row_id bigint, country string, state string, city string"
    initial_df = create_local_df(
        spark, [(1, "x", "y", "b"), (2, "x", "y", "b"), (3, "x", None, "c")], schema
    )
    existing_members = find_new_members(initial_df, [place_dim])
    new_members = find_new_members(
        initial_df.union(create_local_df(spark, [(4, "x", "y", "a")], schema)),
        [place_dim],
        existing_members,
    )

    assert collect_sorted_rows(existing_members[place_dim]) == [
        (10, "x", "y", "b")
    ] and collect_sorted_rows(new_members[place_dim]) == [(20, "x", "y", "a")]
    assert find_new_members(initial_df, [place_dim], existing_members) == {}
    assert collect_sorted_rows(
        add_surrogate_keys(initial_df, existing_members), "row_id", "place_sk"
    ) == [(1, 10), (2, 10), (3, None)]


def test_quality_checks_detect_null_orphan_and_duplicate_keys(spark):
    facts_df = create_local_df(
        spark,
        [("a", 1, 400), ("a", 9, None), ("b", 9, 400), ("c", 8, 400)],
        "reference_id string, date_sk bigint, patient_sk bigint",
    )
    members = {
        DATE: create_local_df(
            spark, [(1, 2016), (1, 2017), (2, 2017)], "date_sk bigint, report_year int"
        ),
        PATIENT: create_local_df(
            spark, [(400, "0-9", "Male"), (401, "0-9", "Male")], PATIENT.schema
        ),
    }
    assert collect_sorted_rows(quality.count_null_keys(facts_df, members)) == [
        ("NULL Date_SK", 0),
        ("NULL Patient_SK", 1),
    ]
    assert collect_sorted_rows(quality.find_orphan_keys(facts_df, members)) == [
        ("date_sk", 3, 2),
        ("patient_sk", 0, 0),
    ]
    assert collect_sorted_rows(quality.find_duplicate_keys(facts_df, members)) == [
        ("dim_date", "date_sk", "1", None, 2),
        ("dim_date", "report_year", "2017", None, 2),
        ("dim_patient", "age_range, patient_gender", "0-9", "Male", 2),
        ("fact", "reference_id", "a", None, 2),
    ]


def test_small_counts_are_suppressed_and_not_derivable_from_totals(spark):
    counts = {
        "large": [11, 30],
        "lone": [4],
        "one small": [3, 20, 40],
        "few": [2, 3, 20],
        "enough": [5, 6, 20],
    }
    facts = [
        (group, f"d{n}")
        for group, sizes in counts.items()
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]
    facts = create_local_df(spark, facts, "kind string, determination string")
    masked_rows = sorted(masked_outcome_counts(facts, "kind").collect())
    assert {
        group: [row.num_reviews for row in masked_rows if row.kind == group]
        for group in counts
    } == {
        "large": [11, 30],
        "lone": [None],
        "one small": [None, None, 40],
        "few": [None, None, None],
        "enough": [None, None, 20],
    }
    assert [
        row.kind for row in masked_rows if row.group_reviews != sum(counts[row.kind])
    ] == ["lone"]
