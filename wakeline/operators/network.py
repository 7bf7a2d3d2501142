"""Graph analysis of the port network, with ports as nodes and voyages as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.calls import ROUTE_KEYS, build_passages, port_calls
from wakeline.operators.graphs import page_rank, shortest_paths
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.timeline import Timeline
from wakeline.session import materialize


def compute_port_importance(legs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each port's outbound and inbound voyage counts and its PageRank, with edges weighted by voyage count."""
    edges = materialize(legs.groupBy(*ROUTE_KEYS).count().toDF("a", "b", "weight"))
    zero = F.lit(0).cast("long")
    endpoints = edges.select(
        F.stack(F.lit(2), "a", "weight", zero, "b", zero, "weight").alias(
            "node", "n_out", "n_in"
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in")
    )
    return degrees.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "port"
    )


def find_fastest_connections(timeline: Timeline, n_sources: int = 5) -> DataFrame:
    """Find shortest paths, weighted by median passage time, from each of the busiest ports to every reachable port."""
    calls = materialize(port_calls(timeline))
    legs = materialize(build_passages(timeline, calls).select(*ROUTE_KEYS, "hours"))
    edges = exact_quantiles(legs, ROUTE_KEYS, "hours", {"weight": 0.5}).toDF(
        "a", "b", "weight"
    )
    busiest_ports = (
        calls.groupBy("port")
        .count()
        .orderBy(F.desc("count"), "port")
        .limit(n_sources)
        .select("port")
    )
    paths = shortest_paths(edges, busiest_ports).filter(
        F.col("source") != F.col("node")
    )
    return paths.toDF("from_port", "to_port", "hours", "via_port")
