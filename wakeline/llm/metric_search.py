"""Exact top-k maximum inner product search over a forest of M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are hash-partitioned into trees of bounded size, which are stored as a table of pages. Each block of
queries is run against every tree, and Spark merges the per-tree results.

Inner product is not a metric, so the problem is reduced to nearest-neighbor search: an extra coordinate, zero for
queries, lifts all vectors in a tree onto a sphere of radius R. Then distance^2 = |query|^2 + R^2 - 2 * score, so the
nearest vectors have the highest scores. Distances are used only for pruning; scores are computed as exact integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.vectors import to_list_array, to_padded_matrix, is_finite
from wakeline.sources.scratch import ScratchSpace, materialize_to_scratch

# One row per page entry. Leaf entries are vectors; routing entries point to the page ``child`` and cover all vectors
# in that subtree within ``radius``. ``to_parent`` is the distance from an entry to its parent routing entry.
INDEX_ENTRY_SCHEMA = "tree int, page int, child int, id bigint, vector array<double>, lift double, radius double, to_parent double"
_HIT_SCHEMA = "query bigint, query_id bigint, id bigint, score bigint, computed bigint"
_NO_CHILD = -1
_NO_SCORE = np.iinfo(np.int64).min
# Scores that overflow a bigint are clamped to these sentinels for ranking, and raise an error if they reach the top k.
_TOO_LOW = _NO_SCORE + 1
_TOO_HIGH = np.iinfo(np.int64).max
# Squaring a larger component risks overflowing a double.
_MAX_COMPONENT = 1e150
# Pruning bounds are widened by this fraction of the norms involved, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6
_QUERIES_PER_TRAVERSAL = 1024


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component as an exact double, or null if any component is null or non-finite."""

    def checked_floor(scaled: Column) -> Column:
        overflow_error = F.raise_error(
            F.concat(F.lit("No distance can be computed with the component "), scaled)
        )
        magnitude = F.abs(scaled)
        return (
            F.when(magnitude < 2**53, F.floor(scaled))
            .when(magnitude < _MAX_COMPONENT, scaled)
            .otherwise(overflow_error)
        )

    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: checked_floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class MetricForest:
    """An M-tree index: the page entries of all trees (:data:`INDEX_ENTRY_SCHEMA`) plus the metadata needed to search."""

    entries: DataFrame
    n_trees: int
    width: int
    scale: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        scale: int = 1024,
        tree_rows: int = 50_000,
        page_rows: int = 128,
    ) -> MetricForest:
        """Build the index, with about ``tree_rows`` vectors per tree and at most ``page_rows`` entries per page.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. No rows are filtered by
        magnitude. Rows are deduplicated on id and vector, and vectors of different lengths are zero-padded. Other
        columns are not read.
        """
        if page_rows < 2:
            raise ValueError("A page must hold at least two entries.")
        scratch = ScratchSpace()
        valid_df = scratch.keep(_usable(vectors, id_col, vector_col, scale))
        n_vectors, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        n_trees = max(
            math.ceil(n_vectors / tree_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        width = max(width or 0, 1)

        def build_tree(table: pa.Table) -> pa.Table:
            return _bulk_load(table.sort_by("id"), width, page_rows)

        partitioned_df = valid_df.withColumn(
            "tree", F.pmod(F.xxhash64("id", "vector"), F.lit(n_trees)).cast("int")
        )
        entries_df = scratch.keep(
            partitioned_df.groupBy("tree").applyInArrow(build_tree, INDEX_ENTRY_SCHEMA)
        )
        scratch.drop(valid_df)
        return cls(entries_df, n_trees, width, scale)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        skip_own_id: bool = True,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_rows: int = 50_000,
    ) -> DataFrame:
        """Return (query_id, rank, id, score) for each query's top ``k`` inner products, breaking ties by smaller id.

        A query gets fewer than ``k`` rows if there are too few vectors, and none are returned if either side is empty.
        Queries are cleaned as in :meth:`build`; different vectors with the same id are separate queries. Raises an
        error if a score in the result overflows a bigint.
        """
        hits_df = self.hits(queries, k, skip_own_id, id_col, vector_col, block_rows)
        window = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
        ranked_df = hits_df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        overflow_error = F.raise_error(
            F.format_string(
                "The score of %d for query %d does not fit a bigint.", "id", "query_id"
            )
        )
        score = F.when(
            F.col("score").isin(_TOO_LOW, _TOO_HIGH), overflow_error
        ).otherwise(F.col("score"))
        return ranked_df.select(
            "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
        )

    def hits(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool,
        id_col: str,
        vector_col: str,
        block_rows: int,
    ) -> DataFrame:
        """Return the top ``k`` hits per tree and query, with the number of inner products evaluated in ``computed``."""
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries_df = materialize_to_scratch(
            _usable(queries, id_col, vector_col, self.scale).withColumn(
                "query", F.xxhash64("id", "vector")
            )
        )
        n_queries, width = queries_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        n_blocks, width = max(1, math.ceil(n_queries / block_rows)), max(
            width or 0, self.width
        )
        queries_df = queries_df.withColumn(
            "block", F.pmod("query", F.lit(n_blocks)).cast("int")
        ).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(self.n_trees - 1))))
        entries_df = self.entries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )

        def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            results = [
                pa.table(
                    {
                        field.split()[0]: pa.array([], pa.int64())
                        for field in _HIT_SCHEMA.split(",")
                    }
                )
            ]
            if len(entries) and len(query_block):
                tree = _MetricTree(entries, width)
                offsets = range(0, len(query_block), _QUERIES_PER_TRAVERSAL)
                results += [
                    tree.best(
                        query_block.slice(offset, _QUERIES_PER_TRAVERSAL),
                        k,
                        skip_own_id,
                    )
                    for offset in offsets
                ]
            return pa.concat_tables(results)

        return (
            entries_df.groupBy("tree", "block")
            .cogroup(queries_df.groupBy("tree", "block"))
            .applyInArrow(search_tree, _HIT_SCHEMA)
        )


def _usable(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    deduplicated_df = (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("raw")
        )
        .dropna()
        .distinct()
    )
    return deduplicated_df.select(
        "id",
        F.explode(F.array_compact(F.array(quantize_vector(F.col("raw"), scale)))).alias(
            "vector"
        ),
    )


def _pairwise_distances(
    a: np.ndarray, b: np.ndarray, products: np.ndarray | None = None
) -> np.ndarray:
    products = a @ b.T if products is None else products
    return np.sqrt(
        np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * products, 0)
    )


def _exact_inner_products(
    a: np.ndarray, b: np.ndarray, products: np.ndarray, maybe_inexact: np.ndarray
) -> np.ndarray:
    """Convert the products to int64, recomputing those flagged in ``maybe_inexact`` with arbitrary-precision integers."""
    scores = np.where(maybe_inexact, 0, products).astype(np.int64)
    for row, column in np.argwhere(maybe_inexact):
        exact_score = sum(
            int(x) * int(y) for x, y in zip(a[row].tolist(), b[column].tolist())
        )
        scores[row, column] = min(max(exact_score, _TOO_LOW), _TOO_HIGH)
    return scores


def _bulk_load(table: pa.Table, width: int, page_rows: int) -> pa.Table:
    """Cluster the vectors top-down around routing objects until each cluster fits in a page. Page 0 is the root."""
    vectors = to_padded_matrix(table["vector"], width)
    squared_norms = np.square(vectors, dtype=float).sum(1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    entries = []
    stack = [(0, np.arange(len(points)), np.zeros(len(points)))]
    n_pages = 1
    while stack:
        page, members, parent_distances = stack.pop()
        if len(members) <= page_rows:
            entries += [
                (page, _NO_CHILD, member, 0.0, distance)
                for member, distance in zip(members, parent_distances)
            ]
            continue
        for cluster in _cluster_points(
            points[members], min(page_rows, math.ceil(2 * len(members) / page_rows))
        ):
            subtree_points = points[members[cluster]]
            pivot = np.square(subtree_points - subtree_points.mean(0)).sum(1).argmin()
            distances = np.linalg.norm(subtree_points - subtree_points[pivot], axis=1)
            entries.append(
                (
                    page,
                    n_pages,
                    members[cluster[pivot]],
                    distances.max(),
                    parent_distances[cluster[pivot]],
                )
            )
            stack.append((n_pages, members[cluster], distances))
            n_pages += 1
    page, child, member, radius, parent_distances = map(np.array, zip(*entries))
    return pa.table(
        {
            "tree": table["tree"].take(member),
            "page": page.astype(np.int32),
            "child": child.astype(np.int32),
            "id": table["id"].take(member),
            "vector": to_list_array(vectors[member]),
            "lift": points[member, -1],
            "radius": radius,
            "to_parent": parent_distances,
        }
    )


def _cluster_points(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Group point indices by the nearest of ``n_clusters`` seeds, falling back to an even split if heavily skewed."""
    seeds = points[
        np.random.default_rng(0).choice(len(points), n_clusters, replace=False)
    ]
    assignments = ((seeds * seeds).sum(1) - 2 * points @ seeds.T).argmin(1)
    order = np.argsort(assignments, kind="stable")
    sizes = np.bincount(assignments)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(order, n_clusters)
    return [
        cluster for cluster in np.split(order, np.cumsum(sizes)[:-1]) if len(cluster)
    ]


class _MetricTree:
    """A single M-tree. Queries are batched so that each page is visited once and scored with a matrix multiplication."""

    def __init__(self, entries: pa.Table, width: int) -> None:
        entries = entries.sort_by("page")
        self.vectors = to_padded_matrix(entries["vector"], width)
        self.points = np.column_stack([self.vectors, entries["lift"].to_numpy()])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.sphere = float(np.linalg.norm(self.points, axis=1).max())
        self.ids, self.children, self.radii, self.to_parent = (
            entries[name].to_numpy() for name in ("id", "child", "radius", "to_parent")
        )
        self.starts = np.concatenate(
            [[0], np.cumsum(np.bincount(entries["page"].to_numpy()))]
        )

    def best(self, queries: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
        vectors = to_padded_matrix(queries["vector"], self.vectors.shape[1])
        query_ids = queries["id"].to_numpy()
        points = np.column_stack([vectors, np.zeros(len(vectors))])
        norms = np.linalg.norm(points, axis=1)
        tolerance = _BOUND_TOLERANCE * (norms + self.sphere)
        scores = np.full((len(points), k), _NO_SCORE)
        ids = np.zeros((len(points), k), np.int64)
        # Each query's search radius is guaranteed to contain k vectors, so anything farther away can be pruned.
        search_radii = self._first_reach(points, k + skip_own_id) + tolerance
        n_computed = np.zeros(len(points), np.int64)

        # Best-first traversal: pages are ordered by the lower bound on their distance to any of their active queries.
        heap = [(0.0, 0, np.arange(len(points)), None, 0.0)]
        while heap:
            _, page, query_idx, pivot_distances, covering_radius = heapq.heappop(heap)
            entry_idx = np.arange(self.starts[page], self.starts[page + 1])
            if pivot_distances is not None:
                in_range = pivot_distances - covering_radius <= search_radii[query_idx]
                query_idx = query_idx[in_range]
                pivot_distances = pivot_distances[in_range]
                # Prune by the triangle inequality, using stored distances to the pivot before computing any new ones.
                is_candidate = (
                    np.abs(pivot_distances[:, None] - self.to_parent[entry_idx])
                    - self.radii[entry_idx]
                    <= search_radii[query_idx, None]
                )
                query_idx = query_idx[is_candidate.any(1)]
                entry_idx = entry_idx[is_candidate.any(0)]
                if not len(query_idx):
                    continue
            n_computed[query_idx] += len(entry_idx)
            products = points[query_idx] @ self.points[entry_idx].T
            if self.children[entry_idx[0]] != _NO_CHILD:
                for entry, distances in zip(
                    entry_idx,
                    _pairwise_distances(
                        points[query_idx], self.points[entry_idx], products
                    ).T,
                ):
                    lower_bounds = distances - self.radii[entry]
                    if (in_range := lower_bounds <= search_radii[query_idx]).any():
                        heap_item = (
                            lower_bounds.min(),
                            self.children[entry],
                            query_idx[in_range],
                            distances[in_range],
                            self.radii[entry],
                        )
                        heapq.heappush(heap, heap_item)
                continue

            maybe_inexact = norms[query_idx, None] * self.lengths[entry_idx] > 2**52
            leaf_scores = _exact_inner_products(
                vectors[query_idx], self.vectors[entry_idx], products, maybe_inexact
            )
            if skip_own_id:
                leaf_scores[query_ids[query_idx, None] == self.ids[entry_idx]] = (
                    _NO_SCORE
                )
            can_improve = leaf_scores.max(1) >= scores[query_idx, -1]
            query_idx = query_idx[can_improve]
            leaf_scores = leaf_scores[can_improve]
            merged_scores = np.hstack([scores[query_idx], leaf_scores])
            merged_ids = np.hstack(
                [
                    ids[query_idx],
                    np.broadcast_to(self.ids[entry_idx], leaf_scores.shape),
                ]
            )
            top_k_idx = np.lexsort((merged_ids, ~merged_scores))[:, :k]
            scores[query_idx], ids[query_idx] = (
                np.take_along_axis(merged, top_k_idx, 1)
                for merged in (merged_scores, merged_ids)
            )
            kth_distances = np.sqrt(
                np.maximum(
                    norms[query_idx] ** 2
                    + self.sphere**2
                    - 2.0 * scores[query_idx, -1],
                    0,
                )
            )
            has_kth_score = scores[query_idx, -1] > _TOO_LOW
            search_radii[query_idx] = np.minimum(
                search_radii[query_idx],
                np.where(has_kth_score, kth_distances + tolerance[query_idx], np.inf),
            )

        row, rank = np.nonzero(scores != _NO_SCORE)
        return pa.table(
            {
                "query": queries["query"].take(row),
                "query_id": query_ids[row],
                "id": ids[row, rank],
                "score": scores[row, rank],
                "computed": n_computed[row],
            }
        )

    def _first_reach(self, points: np.ndarray, n_neighbors: int) -> np.ndarray:
        """Return initial search radii: descend greedily to a leaf and take the distance to its ``n_neighbors``-th id."""
        search_radii = np.full(len(points), np.inf)
        stack = [(0, np.arange(len(points)))]
        while stack:
            page, query_idx = stack.pop()
            entry_idx = np.arange(self.starts[page], self.starts[page + 1])
            if self.children[entry_idx[0]] != _NO_CHILD:
                nearest_child = self.children[entry_idx][
                    _pairwise_distances(
                        points[query_idx], self.points[entry_idx]
                    ).argmin(1)
                ]
                stack += [
                    (child, query_idx[nearest_child == child])
                    for child in np.unique(nearest_child)
                ]
            elif (
                len(
                    entry_idx := entry_idx[
                        np.unique(self.ids[entry_idx], return_index=True)[1]
                    ]
                )
                >= n_neighbors
            ):
                search_radii[query_idx] = np.sort(
                    _pairwise_distances(points[query_idx], self.points[entry_idx])
                )[:, n_neighbors - 1]
        return search_radii
