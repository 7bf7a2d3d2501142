"""Tests for vector search and near-duplicate detection against brute-force reference implementations."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import GroupedData

from tests.llm.support import (
    find_connected_components,
    load_table_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, table
from wakeline.llm import embedding_dedup
from wakeline.llm.embedding_dedup import find_near_duplicate_vectors
from wakeline.llm.metric_search import MetricForest
from wakeline.session import shared_folder

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (9001, None),
    (9002, [1.0, None]),
    (9003, [math.nan, 1.0]),
    (9004, [math.inf, 1.0]),
]


def generate_clustered_vectors(
    n_rows: int, n_dims: int, noise_std: float
) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, n_dims)) * np.linspace(2, 0.3, n_dims)
    points = centroids[rng.integers(25, size=n_rows)] + noise_std * rng.normal(
        size=(n_rows, n_dims)
    )
    return list(enumerate(points.tolist()))


def to_padded_matrix(rows: list[tuple]) -> np.ndarray:
    n_dims = max(len(vector) for _, vector in rows)
    return np.array([[*vector, *[0.0] * (n_dims - len(vector))] for _, vector in rows])


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    matrix = np.floor(1024 * to_padded_matrix(rows)).astype(np.int64)
    results = []
    for (query_id, _), query in zip(rows, matrix):
        if query_id % query_stride == 0:
            scores = [
                (-int(score), vec_id)
                for (vec_id, _), score in zip(rows, matrix @ query)
                if vec_id != query_id
            ]
            results += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            ]
    return results


def brute_force_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    matrix = to_padded_matrix(rows)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T >= threshold * np.outer(norms, norms)) & ~np.eye(
        len(rows), dtype=bool
    )
    components = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    component_ids = [
        min(rows[j][0] for j in components[i] if rows[j][0] is not None)
        for i in range(len(rows))
    ]
    return [
        (vec_id, int(degree), component_id, vec_id == component_id)
        for (vec_id, _), degree, component_id in zip(
            rows, adjacency.sum(1), component_ids
        )
    ]


def test_search_is_exact_with_ties_duplicates_and_edge_cases(spark):
    rows = generate_clustered_vectors(1500, 6, 0.3) + [
        (2000 + n, [3.0, 1.0, 0.0, 0.0, 0.0, 2.0]) for n in range(700)
    ]
    rows += [
        (3000, []),
        (3020, [0.0] * 6),
        (3040, [5.0]),
        (3060, [1e6, -1e6, 0.5]),
        (-20, [1e6, -1e6, 1.5]),
    ]
    vectors = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [*rows, rows[0], *INVALID_VECTORS, (None, [9.0])])
    )
    forest = MetricForest.build(vectors, tree_rows=200, page_rows=6)
    result = forest.search(vectors.filter("vec_id % 20 = 0"), 5, block_rows=50)
    assert_same_rows(result, brute_force_top_k(rows, 20, 5))


def test_search_supports_large_magnitudes_and_raises_only_on_overflow(spark):
    def search_top_k(rows: list[tuple], k: int) -> list[tuple]:
        vectors = table(spark, VECTOR_SCHEMA, rows)
        return sorted(
            MetricForest.build(vectors)
            .search(vectors.filter("vec_id % 100 = 0"), k)
            .collect()
        )

    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 0.5]),
        (2, [3e6, 0.0]),
        (3, [-1e30, 0.25]),
        (100, [0.0, 3e6 + 2**-10]),
    ]
    quantized = 3_000_000 * 1024
    expected = [
        (0, 1, 2, 1024 * quantized),
        (0, 2, 1, 2**21),
        (100, 1, 1, 512 * (quantized + 1)),
        (100, 2, 3, 256 * (quantized + 1)),
    ]
    assert search_top_k(rows, 2) == expected
    with pytest.raises(PySparkException, match="score of 3 for query 0 does not fit"):
        search_top_k(rows, 4)
    with pytest.raises(PySparkException, match="No distance"):
        search_top_k([*rows, (4, [1e300])], 1)


def test_covering_radii_hold_and_bounds_prune_most_dot_products(spark):
    rows = generate_clustered_vectors(20_000, 6, 0.1)
    vectors = table(spark, VECTOR_SCHEMA, rows)
    forest = MetricForest.build(vectors, page_rows=16)
    entries = to_records(forest.entries.filter("tree = 0"))
    parent_by_page = {entry["child"]: entry for entry in entries}

    def distance(a: dict, b: dict) -> float:
        return math.dist([*a["vector"], a["lift"]], [*b["vector"], b["lift"]])

    for entry in entries:
        ancestor = parent_by_page.get(entry["page"])
        assert ancestor is None or entry["to_parent"] == pytest.approx(
            distance(entry, ancestor), abs=1e-6
        )
        while ancestor and entry["child"] < 0:
            assert distance(entry, ancestor) <= ancestor["radius"] + 1e-6
            ancestor = parent_by_page.get(ancestor["page"])
    assert forest.entries.groupBy("tree", "page").count().filter("count > 16").isEmpty()

    hits = forest.hits(
        vectors.filter("vec_id % 500 = 0"), 1, True, "vec_id", "embedding", 1000
    )
    assert sum(hit.computed for hit in hits.collect()) < 0.25 * 40 * len(rows)


def test_search_handles_small_and_empty_inputs(spark):
    small_df = table(spark, VECTOR_SCHEMA, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, VECTOR_SCHEMA, [])
    forest = MetricForest.build(small_df, scale=1)
    assert_same_rows(forest.search(small_df), [(1, 1, 2, 2), (2, 1, 1, 2)])
    assert_same_rows(
        forest.search(small_df.filter("vec_id = 2"), skip_own_id=False),
        [(2, 1, 2, 4), (2, 2, 1, 2)],
    )
    assert (
        forest.search(empty_df).isEmpty()
        and MetricForest.build(empty_df).search(small_df).isEmpty()
    )


def test_near_duplicates_with_exact_duplicates_chains_and_edge_cases(spark):
    chain = [
        (1000 + n, [0.0] * 30 + [math.cos(n / 3), math.sin(n / 3)]) for n in range(12)
    ]
    duplicates = [(2000 + n, [1.0, 2.0, -3.0]) for n in range(300)]
    rows = (
        generate_clustered_vectors(600, 32, 0.42)
        + chain
        + duplicates
        + [(-5, [2e30, 4e30, -6e30]), (None, [1.0, 2.0, -3.1]), duplicates[0]]
    )
    singletons = [*INVALID_VECTORS, (9005, [0.0, 0.0]), (9006, [0.0, 0.0]), (9007, [])]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows + singletons)),
        tile_rows=70,
    )
    assert_same_rows(
        result,
        brute_force_groups(rows, 0.9)
        + [(vec_id, 0, vec_id, True) for vec_id, _ in singletons],
    )


def test_near_duplicates_with_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("n_tiles", "scheme"), [(4, "file"), (32, "file"), (8, "unknown")]
)
def test_tiles_are_shuffled_only_if_tasks_cannot_read_shared_storage(
    spark, monkeypatch, n_tiles, scheme
):
    rows = generate_clustered_vectors(640, 8, 0.5)
    apply_calls = []
    original_apply = GroupedData.applyInArrow
    monkeypatch.setattr(
        embedding_dedup,
        "shared_folder",
        lambda _: shared_folder(spark).replace("file", scheme, 1),
    )
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: apply_calls.append(args) or original_apply(*args),
    )
    result = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, rows), tile_rows=640 // n_tiles
    )
    assert_same_rows(result, brute_force_groups(rows, 0.9))
    assert bool(apply_calls) == (scheme == "unknown")
