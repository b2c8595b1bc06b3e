"""Tests for semantic search, using synthetic findings with known synonyms and input cases with known conditions."""

import random
from collections import Counter, defaultdict
from casemart.queries.common_sql import tokens
from casemart.queries.searches_sql import FILTER_PREDICATE
from casemart.runtime import create_local_df
from casemart.search.batch import SearchBatch
from casemart.search.concepts import IvfConceptIndex, ConceptIndex
from tests.support import collect_sorted_rows

# Candidate rows per question, flagged if they share the majority condition of initial-load rows with all query terms.
CANDIDATES_SQL = f"""
WITH cases AS (SELECT *, {tokens("findings")} AS words FROM case_findings WHERE len(words) > 0),
asked AS (SELECT *, {tokens("query_text")} AS terms FROM concept_questions WHERE len(terms) > 0),
meant AS (
    SELECT question_id, diagnosis_sub_category AS condition FROM asked JOIN cases ON list_has_all(words, terms)
    WHERE load_no = 0 GROUP BY 1, 2
    QUALIFY count(*) >= 5 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY question_id)
)
SELECT question_id, NOT list_has_any(words, terms), row_id, load_no, (diagnosis_sub_category = condition) IS TRUE
FROM asked LEFT JOIN meant USING (question_id) JOIN cases ON {FILTER_PREDICATE}"""


def test_concept_search_finds_synonyms_that_never_cooccur(spark, tmp_path):
    # Synthetic findings in which each condition has two names and its own specialists and treatments.
    conditions = [
        (["lumbago", "backache"], ["orthopedics", "spine"], ["brace", "traction"]),
        (["migraine", "headache"], ["neurology", "brain"], ["triptan", "darkness"]),
        (
            ["diabetes", "hyperglycemia"],
            ["endocrinology", "pancreas"],
            ["insulin", "diet"],
        ),
    ]
    rng = random.Random(2)
    template = "The member has {}. Notes from {} were read. The plan denied {}."
    findings = [
        template.format(*map(rng.choice, conditions[n % 3])) for n in range(600)
    ]
    findings[1] += " Zolmax was tried."
    # Add over 6,000 filler terms, each with a higher document frequency than either name of the rare condition.
    findings += [
        " ".join(f"w{n // 8}x{position}" for position in range(8)) for n in range(6400)
    ]
    findings += [
        template.format(("gout", "podagra")[n % 2], "urate toe", "colchicine")
        for n in range(10)
    ]
    reviews_df = create_local_df(
        spark, enumerate(findings), "row_id bigint, findings string"
    )
    ConceptIndex(spark, str(tmp_path), attributes=()).build(reviews_df)

    queries_df = create_local_df(
        spark,
        enumerate(["Lumbago", "zolmax", "gout"]),
        "search_id bigint, query_text string",
    )
    results = defaultdict(list)
    for hit in sorted(
        ConceptIndex(spark, str(tmp_path), attributes=())
        .search(SearchBatch(queries_df))
        .collect()
    ):
        results[hit.search_id, hit.other_words].append(hit.row_id)
    assert ["lumbago" in findings[row_id] for row_id in results[0, False]] == [
        True
    ] * 10
    assert ["backache" in findings[row_id] for row_id in results[0, True]] == [
        True
    ] * 10
    assert (
        results[1, False] == [1]
        and [row_id % 3 for row_id in results[1, True]] == [1] * 10
    )
    assert ["podagra" in findings[row_id] for row_id in results[2, True][:5]] == [
        True
    ] * 5


def test_ivf_refit_preserves_word_embeddings_and_all_segments(spark, tmp_path):
    # Synthetic findings for eight conditions.
    findings = [
        f"Has illness{n}. Notes on organ{n}. Denied remedy{n}." for n in range(8)
    ] * 20
    reviews_df = create_local_df(
        spark, enumerate(findings), "row_id bigint, findings string"
    )
    index = IvfConceptIndex(spark, str(tmp_path), attributes=())
    index.build(reviews_df)
    index.add(reviews_df.filter("row_id < 16"), 1)
    index.refit()
    batch = SearchBatch(
        create_local_df(spark, [(0, "illness0")], "search_id bigint, query_text string")
    )
    expected = [(0, n) for n in range(0, 160, 8)] + [(1, 0), (1, 8)]
    assert (
        sorted(
            collect_sorted_rows(
                index.search_texts(batch, limit=22), "segment", "row_id"
            )
        )
        == expected
    )


def test_ivf_search_handles_rare_and_out_of_vocabulary_terms(spark, tmp_path):
    # Synthetic findings for eight conditions. One mentions a rare drug; one in a later segment mentions a new disease.
    findings = [
        f"Has illness{n}. Notes on organ{n}. Denied remedy{n}." for n in range(8)
    ] * 20
    findings[1] += " Zolmax."
    schema = "row_id bigint, findings string"
    index = IvfConceptIndex(spark, str(tmp_path), attributes=())
    index.build(create_local_df(spark, enumerate(findings), schema))
    index.add(create_local_df(spark, [(162, f"{findings[2]} Blorbosis.")], schema), 1)
    queries_df = create_local_df(
        spark,
        enumerate(["illness0", "zolmax", "blorbosis"]),
        "search_id bigint, query_text string",
    )

    def count_hits_by_condition() -> Counter:
        return Counter(
            (hit.search_id, hit.row_id % 8)
            for hit in index.search_texts(SearchBatch(queries_df)).collect()
        )

    assert count_hits_by_condition() == {(0, 0): 10, (1, 1): 10, (2, 2): 10}
    index.refit()
    assert count_hits_by_condition() == {(0, 0): 10, (1, 1): 10, (2, 2): 10}
    index.clear(1)
    assert count_hits_by_condition() == {(0, 0): 10, (1, 1): 10}


def test_filtered_search_returns_hits_when_rare_term_occurs_only_in_excluded_rows(
    spark, tmp_path
):
    # Synthetic findings for eight conditions. The only one that mentions the rare drug is outside the filtered year.
    rows = [
        (n, f"Has illness{n % 8}. Notes on organ{n % 8}. Denied remedy{n % 8}.", "2016")
        for n in range(160)
    ]
    rows.append((161, f"{rows[1][1]} Zolmax.", "2015"))
    reviews_df = create_local_df(
        spark, rows, "row_id bigint, findings string, report_year string"
    )
    ivf_index = IvfConceptIndex(
        spark, str(tmp_path / "cells"), attributes=["report_year"]
    )
    flat_index = ConceptIndex(
        spark, str(tmp_path / "scanned"), attributes=["report_year"]
    )
    for index, search in (
        (ivf_index, ivf_index.search_texts),
        (flat_index, flat_index.search),
    ):
        index.build(reviews_df)
        hits_df = search(SearchBatch.of_one(spark, "zolmax", {"report_year": "2016"}))
        assert sorted(collect_sorted_rows(hits_df, "row_id")) == [
            (n,) for n in range(1, 80, 8)
        ]
