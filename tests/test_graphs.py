"""Test the graph algorithms against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from tests.support import assert_same_rows, get_data_dir, to_records, run_sql, table
from wakeline.operators.graphs import connected_components, page_rank, shortest_paths
from wakeline.plans import port_traffic
from wakeline.plans.common_sql import CALLS, PASSAGES

EDGE_SCHEMA = "a string, b string, weight double"


@pytest.fixture
def links():
    """Return weighted edges that include dangling nodes, a zero-weight cycle and nodes with no incoming edges."""
    rng = random.Random(0)
    pairs = sorted(
        {(f"n{rng.randrange(20)}", f"n{rng.randrange(4, 26)}") for _ in range(60)}
    )
    return {
        **{(a, b): float(rng.randint(1, 9)) for a, b in pairs if a != b},
        ("n5", "n6"): 0.0,
        ("n6", "n5"): 0.0,
    }


def reference_pagerank(weights, damping):
    nodes = sorted({node for pair in weights for node in pair})
    matrix = np.array([[weights.get((a, b), 0.0) for b in nodes] for a in nodes])
    matrix[matrix.sum(1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        scores = (1 - damping) / len(nodes) + damping * scores @ (
            matrix / matrix.sum(1, keepdims=True)
        )
    return dict(zip(nodes, scores.tolist()))


def assert_shortest_paths(paths_df, weights, sources):
    distances = {(source, source): 0.0 for source in sources}
    for _ in {node for pair in weights for node in pair}:
        for (a, b), weight in weights.items():
            for source in sources:
                if distances.get((source, a), math.inf) + weight < distances.get(
                    (source, b), math.inf
                ):
                    distances[source, b] = distances[source, a] + weight
    actual = {
        (source, node): (length, predecessor)
        for source, node, length, predecessor in map(tuple, paths_df.collect())
        if source != node
    }
    assert {key: length for key, (length, _) in actual.items()} == pytest.approx(
        {k: v for k, v in distances.items() if k[0] != k[1]}
    )
    for (source, node), (length, predecessor) in actual.items():
        assert distances[source, predecessor] + weights[
            predecessor, node
        ] == pytest.approx(length)
        for _ in actual:
            node = actual[source, node][1] if node != source else node
        assert node == source


def test_connected_components_handles_chains_of_any_length(spark, any_size):
    nodes = random.Random(0).sample(range(-100, 100), 130)
    components = [nodes[:90], nodes[90:128], nodes[128:129], nodes[129:]]
    edges = [
        pair
        for component in components
        for pair in zip(component, component[1:] or component)
    ]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )


def test_connected_components_converges_on_long_ordered_chain_and_star(spark):
    chain_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(30_000, 50_000).selectExpr("id AS a", "99999L AS b")
    sizes_df = (
        connected_components(chain_df.union(star_df)).groupBy("component").count()
    )
    assert_same_rows(sizes_df, [(0, 20_001), (30_000, 20_001)])


def test_empty_graph_has_no_components_ranks_or_paths(spark):
    edges_df = table(spark, EDGE_SCHEMA, [])
    assert connected_components(edges_df).isEmpty() and page_rank(edges_df).isEmpty()
    assert shortest_paths(edges_df, edges_df.select("a")).isEmpty()


def test_page_rank(spark, links, any_size):
    weights = {pair: weight + 1 for pair, weight in links.items()}
    scores_df = page_rank(
        table(
            spark, EDGE_SCHEMA, [(*pair, weight) for pair, weight in weights.items()]
        ),
        damping=0.5,
    )
    assert_same_rows(scores_df, reference_pagerank(weights, 0.5).items())


def test_shortest_paths(spark, links, any_size):
    sources = ["n0", "n5", "n25", "nowhere"]
    edges_df = table(
        spark, EDGE_SCHEMA, [(*pair, weight) for pair, weight in links.items()]
    )
    assert_shortest_paths(
        shortest_paths(edges_df, table(spark, "node string", zip(sources))),
        links,
        sources,
    )


@pytest.fixture(params=["realistic", "awkward"])
def data(request, awkward):
    return awkward if request.param == "awkward" else get_data_dir("sf0.01")


def test_port_importance(spark, data):
    voyage_counts = Counter(
        (row["from_port"], row["to_port"])
        for row in to_records(run_sql(data, f"FROM {PASSAGES}"))
    )
    n_out, n_in = (
        Counter(pair[endpoint] for pair in voyage_counts.elements())
        for endpoint in (0, 1)
    )
    expected = [
        (port, n_out[port], n_in[port], score)
        for port, score in reference_pagerank(voyage_counts, 0.85).items()
    ]
    assert_same_rows(port_traffic.port_importance(spark, data), expected)


def test_fastest_connections(spark, data):
    hours_by_route = defaultdict(list)
    for row in to_records(run_sql(data, f"FROM {PASSAGES}")):
        hours_by_route[row["from_port"], row["to_port"]].append(row["hours"])
    busiest_ports = run_sql(
        data,
        f"SELECT port FROM {CALLS} GROUP BY port ORDER BY count(*) DESC, port LIMIT 5",
    )["port"].to_pylist()
    assert_shortest_paths(
        port_traffic.fastest_connections(spark, data),
        {pair: median(hours) for pair, hours in hours_by_route.items()},
        busiest_ports,
    )
