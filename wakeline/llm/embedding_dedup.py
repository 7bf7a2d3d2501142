"""Exact near-duplicate detection for embeddings, comparing tiles of vectors along their principal axes.

After rotation onto the principal axes, most of a vector's norm lies in its leading dimensions. The remaining dimensions
of two vectors contribute at most the product of their residual norms to the cosine similarity. This bound prunes nearly
all pairs after the leading dimensions, and the rest after a few more.

Identical vectors are deduplicated before comparison. The distinct vectors are sorted along the first axis and split into
tiles, and only tiles that are close enough on that axis are compared. Tiles are written once, and each task reads its
tile pairs from the shared folder. A task emits neighbour counts and one edge per vector, never the full list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.groups import SpanningForest, with_component_ids
from wakeline.llm.vectors import to_padded_matrix, is_finite
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import with_global_row_number
from wakeline.session import shared_folder
from wakeline.sources.scratch import ScratchSpace

# Pruning bounds are computed in single precision and widened by this tolerance; matches are verified in double precision.
_BOUND_TOLERANCE = 1e-3
_PAIRS_PER_BATCH = 1 << 21
_COORDINATES_PER_BATCH = 1 << 21
_MIN_TILES = 4
_TILE_PAIRS_PER_TASK = 32


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = 32_768,
) -> DataFrame:
    """Find near-duplicate vectors and return one row per input row with its id, n_links, component_id and kept.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts the other rows linked
    to a row, ``component_id`` is the smallest id in its connected component, and ``kept`` is true if that id is the
    row's own. Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Shorter
    vectors are zero-padded. Duplicate rows are linked to each other. A row with a null id is linked normally but is
    never kept. Empty input returns no rows, and other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vector = F.col(vector_col)
    scratch = ScratchSpace()
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    input_df = vectors.select(
        F.col(id_col).alias("id"), F.when(is_valid, vector).alias("vector")
    )
    distinct_vectors = scratch.keep(
        input_df.groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        .dropna(subset="vector")
    )
    n_vectors, n_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    axes, energy = compute_principal_axes(
        distinct_vectors.select("vector"), n_dims or 1
    )

    sort_cols = [F.col("along"), F.col("vector")]
    nodes = with_global_row_number(
        distinct_vectors.withColumn("along", _project_onto_axis(axes[:, 0])),
        "node",
        sort_cols,
    )
    scratch.drop(distinct_vectors)
    tile_rows = max(1, min(tile_rows, math.ceil(n_vectors / _MIN_TILES)))
    pruning_dims = _choose_pruning_dimensions(energy, threshold)

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes, pruning_dims, threshold)

    radius = math.sqrt(2 - 2 * threshold) + _BOUND_TOLERANCE
    tiled = nodes.withColumn("tile", F.floor((F.col("node") - 1) / tile_rows))
    matches = scratch.keep(
        _compare_tile_pairs(
            tiled,
            _find_candidate_tile_pairs(tiled, math.ceil(n_vectors / tile_rows), radius),
            compare,
            scratch,
        )
    )
    neighbour_counts = matches.groupBy(F.col("a").alias("node")).agg(
        F.sum("neighbours").alias("neighbours")
    )
    # Join back only vectors with a duplicate or a link, using a hash as the join key to avoid shuffling the vectors.
    node_stats = nodes.select("node", "first", "copies", _vector_hash()).join(
        neighbour_counts, "node", "left"
    )
    linked_nodes = node_stats.filter("copies > 1 OR neighbours > 0")
    component_lookup = LookupTable(
        with_component_ids(linked_nodes, matches.filter("a != b"), scratch).drop(
            "node"
        ),
        ["digest"],
    )
    scratch.clear()

    component_id = F.coalesce("first", "id")
    return component_lookup.join(input_df.select("id", _vector_hash())).select(
        F.col("id").alias(id_col),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0))
            + F.coalesce("neighbours", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).eqNullSafe(True).alias("kept"),
    )


def compute_principal_axes(
    vectors: DataFrame, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes of the normalized vectors as columns, and each axis's fraction of the total squared norm.

    The vectors are not centred, because only a pure rotation preserves their inner products.
    """

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = _normalize_rows(to_padded_matrix(batch["vector"], n_dims))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    cells = (
        vectors.mapInArrow(compute_second_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    moments = np.zeros(n_dims * n_dims)
    moments[cells[0].to_numpy()] = cells[1].to_numpy()
    energy, axes = np.linalg.eigh(moments.reshape(n_dims, n_dims))
    return np.ascontiguousarray(axes[:, ::-1]), energy[::-1] / (energy.sum() or 1)


def _vector_hash() -> Column:
    """Return a 128-bit hash of the vector column, treating 0.0 and -0.0 as equal."""
    return F.struct(
        *(F.xxhash64(F.lit(seed), "vector").alias(f"half_{seed}") for seed in (0, 1))
    ).alias("digest")


def _project_onto_axis(axis: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(
            (_normalize_rows(to_padded_matrix(vectors, len(axis))) * axis).sum(1)
        )

    return project("vector")


def _find_candidate_tile_pairs(
    tiled: DataFrame, n_tiles: int, radius: float
) -> DataFrame:
    """Return the (low, high) tile pairs that may contain a match, repartitioned to a few pairs per task."""
    tile_bounds = tiled.groupBy("tile").agg(
        F.min("along").alias("least"), F.max("along").alias("most")
    )
    all_pairs = tile_bounds.select(
        F.col("tile").alias("low"),
        "most",
        F.explode(F.sequence("tile", F.lit(n_tiles - 1))),
    )
    pair_bounds = all_pairs.withColumnRenamed("col", "high").join(
        tile_bounds.select(F.col("tile").alias("high"), "least"), "high"
    )
    n_tasks = max(
        tiled.sparkSession.sparkContext.defaultParallelism,
        n_tiles**2 // (2 * _TILE_PAIRS_PER_TASK),
    )
    return (
        pair_bounds.filter(F.col("least") - F.col("most") <= radius)
        .select("low", "high")
        .repartition(n_tasks)
    )


def _compare_tile_pairs(
    tiled: DataFrame,
    tile_pairs: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each pair of tiles, falling back to a shuffle only if Arrow cannot open the shared folder."""
    tiled = tiled.select("tile", "node", "copies", "vector")
    schema = "a bigint, b bigint, neighbours bigint"
    if not _is_arrow_accessible(shared_folder(tiled.sparkSession)):
        exploded_pairs = tile_pairs.withColumn(
            "tile", F.explode(F.array_distinct(F.array("low", "high")))
        )
        return (
            tiled.join(exploded_pairs, "tile")
            .groupBy("low", "high")
            .applyInArrow(compare, schema)
        )
    folder = scratch.path(
        scratch.keep(tiled.withColumn("number", F.col("tile")), partition_by=["number"])
    )

    def read_and_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for tile_pair in (row for batch in batches for row in batch.to_pylist()):
            tile_paths = (f"{root}/number={tile}" for tile in set(tile_pair.values()))
            tiles = (
                pq.read_table(
                    path, filesystem=filesystem, partitioning=None, use_threads=False
                )
                for path in tile_paths
            )
            yield from compare(pa.concat_tables(tiles)).to_batches()

    return tile_pairs.mapInArrow(read_and_compare, schema)


def _is_arrow_accessible(folder: str) -> bool:
    try:
        filesystem, path = FileSystem.from_uri(folder)
        return filesystem.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _choose_pruning_dimensions(energy: np.ndarray, threshold: float) -> list[int]:
    """Return the dimension counts at which to prune, starting where the residual energy is well below the threshold."""
    residual_energy = 1 - np.cumsum(energy)
    pruning_dims = [
        min(int((residual_energy > 0.7 * threshold).sum()) + 1, len(energy))
    ]
    while 2 * pruning_dims[-1] < len(energy):
        pruning_dims.append(2 * pruning_dims[-1])
    return pruning_dims


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Rescale by a power of two first so that squaring neither overflows nor underflows.
    scaled = np.ldexp(
        matrix.astype(float), -np.frexp(np.abs(matrix).max(1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compare_tiles(
    tile_pair: pa.Table, axes: np.ndarray, pruning_dims: list[int], threshold: float
) -> pa.Table:
    """Return each matched vector ``a`` with its count of linked rows and its component root ``b`` within this tile pair."""
    tile_pair = tile_pair.sort_by("node")
    nodes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    unit_vectors = _normalize_rows(to_padded_matrix(tile_pair["vector"], len(axes)))
    neighbour_counts = np.zeros(len(nodes), np.int64)
    forest = SpanningForest(len(nodes))
    for a, b in _iter_candidate_pairs(
        (unit_vectors @ axes).astype(np.float32),
        int((tiles == tiles[0]).sum()),
        pruning_dims,
        threshold,
    ):
        # Cap the threshold just below 1 so that vectors with the same direction match despite rounding error.
        is_linked = np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= min(
            threshold, 1 - 1e-15
        )
        a, b = a[is_linked], b[is_linked]
        np.add.at(neighbour_counts, a, copies[b])
        np.add.at(neighbour_counts, b, copies[a])
        forest.link(a, b)
    is_linked = neighbour_counts > 0
    return pa.table(
        {
            "a": nodes[is_linked],
            "b": nodes[forest.roots[is_linked]],
            "neighbours": neighbour_counts[is_linked],
        }
    )


def _iter_candidate_pairs(
    rotated: np.ndarray, n_low: int, pruning_dims: list[int], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs that survive pruning between the first ``n_low`` rows and the rest, or within a single tile."""
    residual_norms = {
        dim: np.linalg.norm(rotated[:, dim:], axis=1) for dim in pruning_dims
    }
    # Append the residual norm as an extra dimension so that one matrix product gives the first upper bound.
    leading = np.column_stack(
        [rotated[:, : pruning_dims[0]], residual_norms[pruning_dims[0]]]
    )
    is_self_join = n_low == len(rotated)
    cutoff = threshold - _BOUND_TOLERANCE
    row_batch_size = max(1, _PAIRS_PER_BATCH // n_low)
    pair_batch_size = max(1, _COORDINATES_PER_BATCH // rotated.shape[1])
    for row_start in range(0, n_low, row_batch_size):
        col_start = row_start if is_self_join else n_low
        upper_bounds = (
            leading[row_start : min(row_start + row_batch_size, n_low)]
            @ leading[col_start:].T
        )
        candidates = np.flatnonzero(upper_bounds >= cutoff)
        for offset in range(0, len(candidates), pair_batch_size):
            flat_idx = candidates[offset : offset + pair_batch_size]
            a = row_start + flat_idx // upper_bounds.shape[1]
            b = col_start + flat_idx % upper_bounds.shape[1]
            partial_dot = (
                upper_bounds.ravel()[flat_idx]
                - residual_norms[pruning_dims[0]][a]
                * residual_norms[pruning_dims[0]][b]
            )
            is_candidate = a < b
            for prev_dim, dim in zip(pruning_dims, pruning_dims[1:]):
                a, b = a[is_candidate], b[is_candidate]
                partial_dot = partial_dot[is_candidate] + np.einsum(
                    "ij,ij->i", rotated[a, prev_dim:dim], rotated[b, prev_dim:dim]
                )
                is_candidate = (
                    partial_dot + residual_norms[dim][a] * residual_norms[dim][b]
                    >= cutoff
                )
            yield a[is_candidate], b[is_candidate]
