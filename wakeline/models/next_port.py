"""Predict a vessel's next port of call at departure."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.operators.calls import build_passages
from wakeline.operators.lookup import LookupTable
from wakeline.operators.timeline import Timeline

# Fallback for when the model has no candidate and the vessel has no previous port.
UNKNOWN_PORT = "(unknown)"

# The grouping columns of each context, mapped to its smoothing pseudocount in voyages. More general
# contexts need more voyages before their most frequent destination is trusted.
_CONTEXT_SMOOTHING = {
    ("imo", "came_from", "from_port"): 0.3,
    ("imo", "from_port"): 0.5,
    ("came_from", "from_port"): 2.0,
    ("from_port",): 3.0,
    ("imo",): 3.0,
    (): 1e6,
}
# Confidence assigned to the prediction that the vessel returns to its previous port.
_RETURN_CONFIDENCE = 0.3


def build_departures(timeline: Timeline) -> DataFrame:
    """Return every voyage with ``came_from``, the origin port of the vessel's previous voyage."""
    voyages = build_passages(timeline).withColumn("event_time", F.col("arrived_at"))
    voyages = timeline.slicing.with_previous(
        voyages, "came_from", F.col("from_port"), ties=["voyage_no"]
    )
    return voyages.select(
        "imo",
        "voyage_no",
        "departed_at",
        "arrived_at",
        "came_from",
        "from_port",
        "to_port",
    )


@dataclass(frozen=True)
class NextPortModel:
    """Destination frequency model, with contexts ranging from one vessel's history to the whole fleet's.

    Each context proposes its most frequent destination, and the candidate with the highest confidence is chosen. The
    top two ports are kept per context, because the first may be the departure port itself.
    """

    proposals: DataFrame

    @classmethod
    def fit(cls, voyages: DataFrame) -> NextPortModel:
        counts = (
            voyages.select(F.inline(_build_contexts()), "to_port")
            .groupBy("context", "doubt", "to_port")
            .count()
        )
        # Window partitions stay small: a context has at most one row per port.
        context_window = Window.partitionBy("context")
        ranked = counts.select(
            "context",
            F.col("to_port").alias("proposed"),
            (
                F.col("count") / (F.sum("count").over(context_window) + F.col("doubt"))
            ).alias("confidence"),
            F.row_number()
            .over(context_window.orderBy(F.desc("count"), "to_port"))
            .alias("rank"),
        )
        return cls(ranked.filter(F.col("rank") <= 2).drop("rank"))

    def save(self, path: str) -> None:
        self.proposals.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextPortModel:
        return cls(
            spark.read.schema(
                "context string, proposed string, confidence double"
            ).parquet(path)
        )

    def predict(self, voyages: DataFrame) -> DataFrame:
        """Add ``predicted_port``, which is never the departure port. The ``to_port`` label is not used to predict."""
        candidates = LookupTable(self.proposals, ["context"]).join(
            voyages.select("*", F.inline(_build_contexts()))
        )

        def build_candidate(port: Column, confidence: Column) -> Column:
            is_eligible = port != F.col("from_port")
            return F.when(
                is_eligible, F.struct((-confidence).alias("doubt"), port.alias("port"))
            )

        best_learned = F.min(build_candidate(F.col("proposed"), F.col("confidence")))
        best = F.least(
            best_learned, build_candidate(F.col("came_from"), F.lit(_RETURN_CONFIDENCE))
        )
        return candidates.groupBy(*voyages.columns).agg(
            F.coalesce(best["port"], F.lit(UNKNOWN_PORT)).alias("predicted_port")
        )


def _build_contexts() -> Column:
    def build_context(columns: tuple[str, ...], smoothing: float) -> Column:
        key = F.to_json(F.struct(F.lit(" ".join(columns)).alias("by"), *columns))
        return F.struct(key.alias("context"), F.lit(smoothing).alias("doubt"))

    return F.array(
        *(
            build_context(columns, smoothing)
            for columns, smoothing in _CONTEXT_SMOOTHING.items()
        )
    )
