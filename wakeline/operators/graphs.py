"""Iterative graph algorithms built on joins and aggregations, with one code path for graphs of any size.

Each algorithm runs to convergence. Intermediate results are checkpointed to shared scratch storage, which truncates
the lineage and limits recomputation after an executor failure to part of an iteration. Edges of high-degree nodes
are partially aggregated before the shuffle, and adaptive query execution handles their skew in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.sources.scratch import ScratchSpace

_PAGE_RANK_TOLERANCE = 1e-11
# Iterations between checkpoints. They run as one query, which shuffles the edges only once.
_PAGE_RANK_STEPS = 10


def find_component_roots(
    edges: DataFrame, output_scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return (node, root) for the undirected edges (a, b). Nodes are connected if and only if they share a root.

    Each iteration contracts the graph: every node maps to the lowest-hashing of itself and its neighbours, and edges
    are relabelled accordingly. Hash order is independent of topology, so even a path graph roughly halves per
    iteration. Edges with a null endpoint are ignored. The result is stored in ``output_scratch``.
    """
    scratch, mappings = ScratchSpace(), []
    edges = scratch.keep(
        edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    while not edges.isEmpty():
        adjacency = edges.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
        )
        min_neighbors = adjacency.groupBy("node").agg(
            F.min_by("other", F.xxhash64("other")).alias("other")
        )
        mapping = scratch.keep(
            min_neighbors.select(
                "node",
                F.least(_hash_order_key("node"), _hash_order_key("other"))[
                    "name"
                ].alias("root"),
            )
        )
        relabelled = (
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .filter("x != y")
        )
        contracted = scratch.keep(
            relabelled.select(F.least("x", "y"), F.greatest("x", "y"))
            .toDF("a", "b")
            .distinct()
        )
        scratch.drop(edges)
        edges = contracted
        mappings.append(mapping)

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("root", "later"), "root", "left")
        roots = joined.select("node", F.coalesce("later", "root").alias("root"))
    roots = (output_scratch or ScratchSpace()).keep(roots)
    scratch.clear()
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected edges (a, b), using each component's smallest node as its ID."""
    roots = find_component_roots(edges)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(component_ids, "root").select("node", "component")


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the converged PageRank as (node, score) for distinct edges (a, b, weight). Scores sum to 1.

    Redistributing the score of dangling nodes uniformly only scales the solution of x = 1 + damping × inflow(x),
    so that simpler system is solved and then normalised.
    """
    scratch = ScratchSpace()
    out_weights = edges.groupBy("a").agg(F.sum("weight").alias("total"))
    transitions = scratch.keep(
        edges.join(out_weights, "a").select(
            "a", "b", (damping * F.col("weight") / F.col("total")).alias("share")
        )
    )
    base_ranks = scratch.keep(
        transitions.select(F.explode(F.array("a", "b")).alias("node"))
        .distinct()
        .withColumn("value", F.lit(1.0))
    )

    def update_ranks(current_ranks: DataFrame) -> DataFrame:
        contributions = transitions.join(current_ranks.toDF("a", "value"), "a").select(
            "b", F.col("value") * F.col("share")
        )
        return (
            base_ranks.union(contributions)
            .groupBy("node")
            .agg(F.sum("value").alias("value"))
        )

    ranks, total = base_ranks, 0.0
    while True:
        next_ranks = ranks
        for _ in range(_PAGE_RANK_STEPS):
            next_ranks = update_ranks(next_ranks)
        previous_ranks = ranks
        ranks = scratch.keep(next_ranks)
        if previous_ranks is not base_ranks:
            scratch.drop(previous_ranks)
        # Ranks never decrease between iterations, so the increase in the total is the L1 norm of the change.
        previous_total = total
        total = ranks.agg(F.sum("value")).first()[0] or 0.0
        if total - previous_total <= _PAGE_RANK_TOLERANCE * total:
            scratch.clear(but=[ranks])
            return ranks.select("node", (F.col("value") / total).alias("score"))


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return shortest paths (source, node, distance, via) from ``sources`` over the edges (a, b, weight ≥ 0).

    ``via`` is the predecessor of ``node`` on a shortest path, or null for the source itself. Each iteration relaxes
    the outgoing edges of nodes whose distance just improved. On a tie, the path found first is kept.
    """
    scratch = ScratchSpace()
    edges = scratch.keep(edges.select("a", "b", "weight"))
    paths = scratch.keep(
        sources.toDF("source").select(
            "source",
            F.col("source").alias("node"),
            F.lit(0.0).alias("distance"),
            F.lit(True).alias("new"),
            F.lit(None).cast(edges.schema["a"].dataType).alias("via"),
        )
    )
    while not (frontier := paths.filter("new")).isEmpty():
        extended_paths = frontier.join(edges, F.col("node") == F.col("a")).select(
            "source", "b", F.col("distance") + F.col("weight"), "new", "a"
        )
        candidates = paths.withColumn("new", F.lit(False)).union(extended_paths)
        shortest = candidates.groupBy("source", "node").agg(
            F.min(F.struct("distance", "new", "via")).alias("best")
        )
        previous_paths = paths
        paths = scratch.keep(shortest.select("source", "node", "best.*"))
        scratch.drop(previous_paths)
    scratch.clear(but=[paths])
    return paths.drop("new")


def _hash_order_key(node_column: str) -> Column:
    return F.struct(
        F.xxhash64(node_column).alias("hash"), F.col(node_column).alias("name")
    )
