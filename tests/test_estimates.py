"""Check that sketch-based estimates stay within their documented error bounds."""

import math

from casemart.queries import estimates
from casemart.queries.common_sql import ALL_LOADS, FACTS, HISTORY, SCORES, tokens
from tests.support import run_sql


def test_approx_distinct_id_counts_are_within_three_percent(spark, folder):
    sql = f"""
    WITH {ALL_LOADS}
    SELECT load_no, (SELECT count(*) FROM raw e WHERE e.load_no <= r.load_no), count(DISTINCT reference_id),
        (SELECT count(DISTINCT reference_id) FROM raw e WHERE e.load_no <= r.load_no)
    FROM raw r GROUP BY load_no ORDER BY load_no"""
    result = sorted(estimates.approx_id_uniqueness(spark, folder).collect())
    for approx_row, exact_row in zip(
        result, run_sql(sql, folder).fetchall(), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(approx - exact) <= max(2, 0.03 * exact)
            for approx, exact in zip(approx_row[2:], exact_row[2:])
        )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(spark, folder):
    sql = f"""
    WITH {HISTORY}, {FACTS}, {SCORES}
    SELECT (report_year, determination), list(sentiment ORDER BY sentiment) FROM facts JOIN scores USING (findings)
    GROUP BY ALL"""
    groups = dict(run_sql(sql, folder).fetchall())
    result = estimates.approx_sentiment_quantiles(spark, folder).collect()

    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in result:
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            min_rank, max_rank = math.floor(
                (quantile - 0.01) * row.num_scored
            ), math.ceil((quantile + 0.01) * row.num_scored)
            assert any(
                abs(estimate - value) < 1e-9
                for value in groups[row[:2]][max(min_rank, 1) - 1 : max_rank]
            )


def test_all_frequent_phrases_are_reported_with_bounded_count_error(spark, folder):
    sql = f"""
    SELECT phrase, count(*) FROM (
        SELECT unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
        FROM (SELECT {tokens("findings")} AS words FROM review_history)
    ) GROUP BY ALL"""
    exact_counts = dict(run_sql(sql, folder).fetchall())
    total = sum(exact_counts.values())
    approx_counts = dict(estimates.approx_search_suggestions(spark, folder).collect())

    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.001 * total
    } <= set(approx_counts)
    for phrase, estimate in approx_counts.items():
        assert exact_counts[phrase] >= 0.0005 * total
        assert 0 <= estimate - exact_counts[phrase] <= 0.001 / 8 * total
