import numpy as np
import pyarrow as pa

from casemart.batches import (
    find_best_match,
    find_top_k_matches,
    build_membership_lookup,
    list_contains,
)


def test_float32_rounding_does_not_change_best_match():
    rng = np.random.default_rng(0)
    targets = rng.normal(size=(40, 128))
    # Add near-duplicate targets that are indistinguishable from the originals in float32.
    targets = np.vstack([targets, targets[:20] + 1e-9 * rng.normal(size=(20, 128))])
    queries = rng.normal(size=(3_000, 128))
    queries, targets = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (queries, targets)
    )
    for subset in (targets, targets[:40], targets[:1]):
        assert (
            find_best_match(queries, subset).tolist()
            == find_top_k_matches(queries, subset, 1)[0].ravel().tolist()
        )


def test_membership_lookup_matches_list_contains():
    word_lists = pa.array(
        [["b", "a", "b"], [], None, ["c"], ["a"]], pa.list_(pa.string())
    )
    for subset in (word_lists, word_lists[1:3], word_lists[3:]):
        lookup = build_membership_lookup(subset)
        assert [lookup(word).tolist() for word in "abcd"] == [
            list_contains(subset, word).tolist() for word in "abcd"
        ]
