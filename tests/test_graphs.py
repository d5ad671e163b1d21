"""Compare connected components and PageRank with single-machine reference implementations."""

import random

import numpy as np
import pytest

from clicktide.operators.graphs import connected_components, page_rank
from clicktide.plans.logins import login_attack_rings
from clicktide.plans.urls import url_navigation_rank
from clicktide.plans.urls_sql import PAGE_TRANSITIONS
from tests.support import collect_sorted_rows, run_sql, to_tuples


def reference_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in component_by_node.values()}


def assert_is_page_rank(ranks_df, edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    steady_state = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )
    names, weights_in, weights_out, scores = map(
        list, zip(*collect_sorted_rows(ranks_df), strict=True)
    )
    assert names == nodes
    assert weights_in == list(weights.sum(axis=0))
    assert weights_out == list(weights.sum(axis=1))
    assert scores == pytest.approx(steady_state / steady_state.sum(), rel=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_connected_components_with_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2**62, n) for n in range(1000, 1100)),
    ]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(40)]
    edges_df = spark.createDataFrame(
        [*edges, *edges, (7000, 7000)], "source bigint, target bigint"
    )
    labels = collect_sorted_rows(connected_components(edges_df))
    assert len(labels) == len(dict(labels))
    assert reference_connected_components(labels) == reference_connected_components(
        edges
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_attack_rings_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges_sql = """
        SELECT user_id, ip FROM login_events
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip NOT IN ('', 'unknown')
    """
    expected = []
    for ring in reference_connected_components(
        set(to_tuples(run_sql(edges_sql, data_dir)))
    ):
        users = [node for node in ring if isinstance(node, int)]
        if len(users) > 1:
            expected += [
                (user, min(users), len(users), len(ring) - len(users)) for user in users
            ]
    assert collect_sorted_rows(login_attack_rings(spark, data_dir)) == sorted(expected)


def test_page_rank_with_split_hub_rank_sink_and_dangling_nodes(spark):
    edges = [("hub", f"page{n}", n + 1) for n in range(30)]
    edges += [(f"page{n}", "hub", 1) for n in range(20)]
    edges += [
        ("page0", "trap", 5),
        ("trap", "pit", 1),
        ("pit", "trap", 1),
        ("door", "hub", 2),
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    assert_is_page_rank(page_rank(edges_df, task_edges=4), edges)


def test_navigation_rank_matches_reference(spark, awkward_data):
    transitions = to_tuples(run_sql(PAGE_TRANSITIONS, awkward_data))
    assert_is_page_rank(url_navigation_rank(spark, awkward_data), transitions)


def test_navigation_rank_is_empty_without_transitions(spark, empty_data):
    assert url_navigation_rank(spark, empty_data).isEmpty()
