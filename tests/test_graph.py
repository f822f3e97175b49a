import random

import numpy as np

from shelfshift.operators import graph
from tests.comparison import assert_same_rows
from tests.made_up import create_df


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels.items()


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(500)]
    star = [(1000, n) for n in range(1001, 1200)]
    random_edges = [
        (rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(150)
    ]
    all_edges = [*chain, *star, *random_edges, (2000, 2000), (1, 0), (1, 0)]
    nodes = {node for edge in all_edges for node in edge} | {3000}

    merge_calls = []
    merge = graph._merge_into_neighbour
    monkeypatch.setattr(
        graph,
        "_merge_into_neighbour",
        lambda edges, seed: merge_calls.append(seed) or merge(edges, seed),
    )
    components = graph.connected_components(
        create_df(spark, "id bigint", [(node,) for node in nodes]),
        "id",
        create_df(spark, "x bigint, y bigint", all_edges),
        "label",
    )
    assert_same_rows(components, brute_force_components(nodes, all_edges))
    assert len(merge_calls) < 20


def test_isolated_nodes_form_singleton_components(spark):
    components = graph.connected_components(
        spark.range(2), "id", create_df(spark, "x bigint, y bigint", []), "label"
    )
    assert_same_rows(components, [(0, 0), (1, 1)])


def test_markov_shares_match_matrix_powers(spark):
    rows = [
        ("a", 0, 1, 0.75),
        ("a", 0, 2, 0.25),
        ("a", 1, 1, 0.5),
        ("a", 1, 2, 0.5),
        ("b", 0, 0, 1.0),
    ]
    transitions = create_df(
        spark, "g string, state bigint, next_state bigint, probability double", rows
    )
    matrix = np.array([[0, 0.75, 0.25], [0, 0.5, 0.5], [0, 0, 1]])
    shares = [
        np.full(3, 1 / 3) @ np.linalg.matrix_power(matrix, steps) for steps in (1, 5)
    ]
    expected = [
        ("a", state, shares[0][state], shares[1][state]) for state in range(3)
    ] + [("b", 0, 1.0, 1.0)]
    assert_same_rows(graph.compute_markov_shares(transitions, ["g"], [1, 5]), expected)
