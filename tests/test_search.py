import json
import math

import pytest
from casemart.search.index import SearchIndex
from casemart.search.ranking import search
from tests.support import (
    Interrupted,
    interrupt_write,
    make_reviews,
    collect_sorted_rows,
)


def test_bm25_and_cosine_scores_match_hand_computed_values(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_reviews(
            spark,
            {"findings": "knee knee pain"},
            {"findings": "pain"},
            {"findings": "?"},
        )
    )
    (hit,) = search(index, "Knee", ["findings"]).collect()
    assert hit.findings == "knee knee pain"
    assert hit.text_match == pytest.approx(
        math.log(2) * 2.2 * 2 / (2 + 0.3 + 0.9 * 3 / 2)
    )
    assert hit.cosine_similarity == pytest.approx(
        (1 + math.log(2)) / math.hypot(1 + math.log(2), 1)
    )


@pytest.mark.parametrize("table", ["postings", "documents"])
def test_interrupted_rebuild_keeps_previous_index_searchable(spark, tmp_path, table):
    index = SearchIndex(spark, str(tmp_path))
    index.build(make_reviews(spark, {"findings": "old knee text"}))
    with interrupt_write(table), pytest.raises(Interrupted):
        index.build(make_reviews(spark, {"findings": "new heart text"}))
    assert search(index, "heart").isEmpty()
    assert collect_sorted_rows(search(index, "knee", ["findings"]), "findings") == [
        ("old knee text",)
    ]

    index.build(make_reviews(spark, {"findings": "new heart text"}))
    assert collect_sorted_rows(search(index, "text", ["findings"]), "findings") == [
        ("new heart text",)
    ]
    assert len(index.unused_folders()) == 2
