"""Detect near-duplicate texts with SimHash (Charikar, 2002), pruning candidate pairs with a pivot distance table.

The table holds each fingerprint's Hamming distances to a set of fixed fingerprints, the pivots. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own distance.
Pairs whose lower bound exceeds the threshold are pruned, and the remaining pairs are verified exactly.

Pivot filtering alone would still visit every pair, so Spark first buckets the fingerprints: when split into b blocks
of bits, fingerprints within d bits match in at least b - d blocks. Identical fingerprints are deduplicated, skewed
buckets are split into tiles compared by separate tasks, and each task emits at most one edge per fingerprint. None
of these steps changes the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.columns import PACKED_ROW_COL, packed, text_or_empty, unpack_rows
from wakeline.llm.groups import SpanningForest, with_component_ids
from wakeline.operators.lookup import LookupTable
from wakeline.session import get_shuffle_partitions
from wakeline.sources.scratch import ScratchSpace

_FINGERPRINT_BITS = 64
_SEED = 42
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20
# One extra bucket lookup for a fingerprint costs about as much as checking this many pairs against the pivots.
_PAIRS_PER_LOOKUP = 64
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matching texts within a Hamming distance of ``max_bits``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle forms a single
    shingle. Null or empty text has fingerprint zero and is matched like any other. Every shingle contributes,
    regardless of text length. ``n_pivots`` and ``tile_rows`` affect performance only, not results.
    """

    shingle_words: int = 4
    max_bits: int = 4
    n_pivots: int = 32
    tile_rows: int = 4096
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_bits < _FINGERPRINT_BITS // 2
            or self.n_pivots < 1
        ):
            raise ValueError(
                "Needs a word per shingle, a pivot, and a distance of 0 to 31 bits."
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the 64-bit fingerprint as a bigint. A bit is 1 if it is set in over half the XXH64 shingle hashes."""
        shingle_words = self.shingle_words

        @F.arrow_udf("bigint")
        def fingerprint_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.array(
                    [
                        _compute_fingerprint(text.as_py(), shingle_words)
                        for text in texts
                    ],
                    np.uint64,
                ).view(np.int64)
            )

        return fingerprint_udf(text.cast("binary"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

        Duplicate rows get the same result. Rows with a null id are matched normally but never supply the component
        id. Empty input returns no rows, and other columns are not read.
        """
        scratch = ScratchSpace()
        fingerprints = docs.select(
            F.col(self.id_col).alias("id"),
            self.fingerprint(text_or_empty(self.text_col)).alias("node"),
        )
        fingerprints = scratch.keep(fingerprints)
        # Spread heavily duplicated texts across tasks to handle skew, and avoid sending fingerprints through the driver.
        representatives = LookupTable(
            self._leaders(fingerprints, F.col("id"), scratch),
            ["node"],
            may_broadcast=False,
        )
        scratch.clear(but=[fingerprints])
        return representatives.join(fingerprints, "inner").select(
            F.col("id").alias(self.id_col),
            F.col("node").alias("fingerprint"),
            F.col("first").alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one full row per group, keeping the row with the smallest id (nulls last)."""
        scratch = ScratchSpace()
        doc_id = F.col(self.id_col)
        text = text_or_empty(self.text_col)
        # The text hash breaks ties between rows with the same id.
        sort_key = F.struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("id"),
            F.xxhash64(text).alias("hash"),
        )
        fingerprints = scratch.keep(
            docs.select(
                sort_key.alias("identity"), self.fingerprint(text).alias("node")
            )
        )
        representatives = scratch.keep(
            self._leaders(fingerprints, F.col("identity"), scratch)
        )
        scratch.clear(but=[representatives])
        # Simple non-null keys let the window and the join share a single shuffle of the texts.
        join_keys = ["name", "hash"]
        representatives = representatives.select(
            F.xxhash64("first.id").alias("name"), "first.hash"
        ).distinct()
        keyed_rows = packed(docs, name=F.xxhash64(doc_id), hash=F.xxhash64(text))
        row_number = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(
                F.xxhash64(F.to_json(PACKED_ROW_COL))
            )
        )
        return unpack_rows(
            keyed_rows.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(representatives, join_keys, "semi")
        )

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return edges (a, b) between the distinct fingerprints in ``node``.

        The edges yield the same connected components as the full set of pairs within ``max_bits``.
        """
        n_nodes = nodes.count()
        masks = _bucket_masks(n_nodes, self.max_bits)
        buckets = F.array(
            *(
                F.xxhash64(F.col("node").bitwiseAND(F.lit(mask)), F.lit(mask))
                for mask in masks
            )
        )
        bucketed = nodes.select("node", F.explode(buckets).alias("bucket"))
        skewed_buckets = (
            bucketed.groupBy("bucket").count().filter(F.col("count") > self.tile_rows)
        )
        skewed_buckets = LookupTable(
            skewed_buckets.select(
                "bucket", F.ceil(F.col("count") / self.tile_rows).alias("tiles")
            ),
            ["bucket"],
        )

        # Replicate each fingerprint to every tile pair that includes its own tile. Most buckets have a single tile.
        n_tiles = F.coalesce("tiles", F.lit(1))
        tiled = skewed_buckets.join(bucketed).select(
            "node",
            "bucket",
            F.pmod(F.xxhash64("node"), n_tiles).alias("own"),
            F.explode(F.sequence(F.lit(0), n_tiles - 1)),
        )
        tile_pair_key = F.xxhash64(
            "bucket", F.least("own", "col"), F.greatest("own", "col")
        )
        n_tile_replicas = (
            skewed_buckets.table.agg(F.sum(F.col("tiles") * F.col("tiles"))).first()[0]
            or 0
        )
        n_rows = n_nodes * len(masks) + n_tile_replicas * self.tile_rows
        n_tasks = max(
            get_shuffle_partitions(nodes.sparkSession) * 4,
            math.ceil(n_rows / _ROWS_PER_TASK),
        )
        task_assignments = tiled.select(
            "node",
            tile_pair_key.alias("meeting"),
            F.signum(F.col("own") - F.col("col")).cast("tinyint").alias("side"),
            F.pmod(tile_pair_key, F.lit(n_tasks)).alias("task"),
        )
        pivots = np.random.default_rng(_SEED).integers(
            0, 1 << _FINGERPRINT_BITS, self.n_pivots, np.uint64
        )
        max_bits = self.max_bits

        def find_edges(rows: pa.Table) -> pa.Table:
            return _link_fingerprints(rows, pivots, max_bits)

        return task_assignments.groupBy("task").applyInArrow(
            find_edges, "a bigint, b bigint"
        )

    def _leaders(
        self, fingerprints: DataFrame, name: Column, scratch: ScratchSpace
    ) -> DataFrame:
        nodes = scratch.keep(
            fingerprints.groupBy("node").agg(F.min(name).alias("first"))
        )
        return with_component_ids(nodes, self.links(nodes.select("node")), scratch)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(0, np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def _bucket_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_bits`` match under at least one.

    More blocks give smaller buckets but more masks. The block count minimizes estimated cost for ``n_fingerprints``.
    """

    def estimate_cost(n_blocks: int) -> float:
        expected_pairs = n_fingerprints / 2 ** (
            _FINGERPRINT_BITS * (n_blocks - max_bits) / n_blocks + 1
        )
        return math.comb(n_blocks, max_bits) * (_PAIRS_PER_LOOKUP + expected_pairs)

    n_blocks = min(range(max_bits + 1, _FINGERPRINT_BITS + 1), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_fingerprints(rows: pa.Table, pivots: np.ndarray, max_bits: int) -> pa.Table:
    """Return edges connecting the near-duplicate fingerprints assigned to one task."""
    fingerprints, node_ids = np.unique(
        rows["node"].to_numpy().view(np.uint64), return_inverse=True
    )
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot).astype(np.int8) for pivot in pivots]
    )
    tile_pair_ids = np.unique(rows["meeting"].to_numpy(), return_inverse=True)[1]
    sides = rows["side"].to_numpy()

    # Sort by tile pair, then by distance to the first pivot, so that each row's candidates directly follow it.
    sort_keys = tile_pair_ids * 2 * _FINGERPRINT_BITS + pivot_distances[0, node_ids]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    node_ids = node_ids[order]
    sides = sides[order]
    forest = SpanningForest(len(fingerprints))
    for left, right in _iter_index_pairs(
        np.searchsorted(sort_keys, sort_keys + max_bits, "right")
    ):
        # When comparing two different tiles, skip same-tile pairs: that tile's self-comparison covers them.
        should_compare = sides[left] + sides[right] == 0
        a = node_ids[left[should_compare]]
        b = node_ids[right[should_compare]]
        is_disconnected = forest.roots[a] != forest.roots[b]
        a, b = a[is_disconnected], b[is_disconnected]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[a] - distances[b]) <= max_bits
            a, b = a[is_candidate], b[is_candidate]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_bits
        forest.link(a[is_match], b[is_match])
    is_non_root = forest.roots != np.arange(len(fingerprints))
    signed_fingerprints = fingerprints.view(np.int64)
    return pa.table(
        {
            "a": signed_fingerprints[forest.roots[is_non_root]],
            "b": signed_fingerprints[is_non_root],
        }
    )


def _iter_index_pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs (i, j) with i < j < ends[i] in batches of bounded size."""
    pair_counts = ends - np.arange(len(ends)) - 1
    cumulative_counts = np.cumsum(pair_counts)
    split_points = np.searchsorted(
        cumulative_counts,
        np.arange(_PAIRS_PER_BATCH, cumulative_counts[-1], _PAIRS_PER_BATCH),
    )
    for rows in np.split(np.arange(len(ends)), split_points):
        left = np.repeat(rows, pair_counts[rows])
        row_offsets = np.cumsum(pair_counts[rows]) - pair_counts[rows]
        yield left, left + 1 + np.arange(len(left)) - np.repeat(
            row_offsets, pair_counts[rows]
        )
