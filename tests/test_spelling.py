import random
from collections import defaultdict

import pytest

from casemart.operators.components import connected_components
from casemart.operators.spelling import group_spelling_variants
from casemart.queries.checks import member_variant_groups
from casemart.queries.common_sql import FACTS, HISTORY, MEMBERS
from casemart.runtime import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component by merging sets along each edge."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_variant_groups_match_all_pairs_comparison(spark, folder):
    sql = f"""
    WITH {HISTORY}, {FACTS}, {MEMBERS}
    SELECT (dimension, value_2), count(*) FROM pairs WHERE dimension IN ('diagnosis', 'treatment') GROUP BY ALL"""
    counts = dict(run_sql(sql, folder).fetchall())

    def is_within_one_edit(a: str, b: str) -> bool:
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])

    groups = find_connected_components(
        (a, b)
        for a in counts
        for b in counts
        if a[0] == b[0] and is_within_one_edit(a[1].lower(), b[1].lower())
    )
    expected = [
        (
            *key,
            count,
            min(groups[key], key=lambda variant: (-counts[variant], variant))[1],
            len(groups[key]),
        )
        for key, count in counts.items()
    ]
    assert_same_rows(member_variant_groups(spark, folder).collect(), expected)


def test_variants_group_transitively_and_transposition_counts_as_two_edits(spark):
    values = [
        "cold",
        "cord",
        "CARD",
        "card",
        "card",
        "cards",
        "ab",
        "ba",
        "x😀z",
        "xyz",
    ]
    groups_df = group_spelling_variants(
        create_local_df(spark, [(value,) for value in values], "value string"),
        {"any": "value"},
    )
    assert collect_sorted_rows(
        groups_df.select("proposed_spelling", "group_size").distinct()
    ) == [
        ("ab", 1),
        ("ba", 1),
        ("card", 5),
        ("xyz", 2),
    ]


@pytest.mark.parametrize("max_task_edges", [0, 40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, as_if_large, max_task_edges
):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(1_000, 1_001 + n) for n in range(100)]
    edges += [tuple(rng.sample(range(2_000, 2_200), 2)) for _ in range(80)]

    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, max_task_edges).collect():
        nodes_by_component[component].add(node)
    assert {
        node: nodes for nodes in nodes_by_component.values() for node in nodes
    } == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
