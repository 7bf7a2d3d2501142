"""Predict the hours until a ship under way reaches its next port."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    KMH_PER_KNOT,
    great_circle_km,
    is_valid_position,
    plausible_speed,
)
from wakeline.functions.instants import hours_between, parse_iso_timestamp
from wakeline.functions.status import is_port_stay, is_under_way
from wakeline.operators.calls import port_calls
from wakeline.operators.lookup import LookupTable
from wakeline.operators.timeline import Timeline, get_max_row_per_key
from wakeline.session import materialize

HORIZON_HOURS = 72

# Baseline estimates outside this range are stale or implausible and are skipped.
_EARLIEST_HOURS, _LATEST_HOURS = -3, 96
# Baseline estimates are binned on a square-root scale, which gives finer resolution close to arrival.
_BINS_PER_SQRT_HOUR = 4
# Positions within this many hours of arrival are used to locate the declared destination.
_NEAR_ARRIVAL_HOURS = 2
_DEFAULT_SPEED_KNOTS = 12

_PASSAGE_STATS_KEYS = ["imo", "last_port"]
_DESTINATION_KEYS = ["destination"]


def build_observations(timeline: Timeline) -> DataFrame:
    """Return one row per ship and timestamp under way, with point-in-time features such as the ``last_stay`` in port."""
    is_relevant = is_under_way() | is_port_stay()
    status_cols = {
        "under_way": is_under_way(),
        "port": F.when(is_port_stay(), F.col("current_port")),
    }
    points = timeline.with_columns(status_cols).per_instant(
        is_relevant,
        *status_cols,
        "eta",
        "destination",
        "speed",
        "latitude",
        "longitude",
    )
    port_stay = F.when(F.col("port").isNotNull(), F.struct("port", "event_time"))
    return (
        timeline.slicing.with_last_known(points, "last_stay", port_stay)
        .filter("under_way")
        .drop("under_way", "port")
    )


def build_arrival_examples(timeline: Timeline) -> DataFrame:
    """Return observations followed by an arrival within the horizon, labelled with ``arrived_at`` and ``actual_hours``."""
    arrivals = port_calls(timeline).select(
        "imo", F.col("arrived_at").alias("event_time"), "arrived_at"
    )
    with_next_arrival = timeline.slicing.as_of(
        build_observations(timeline), arrivals, "arrived_at", forward=True, strict=True
    )
    examples = with_next_arrival.withColumn(
        "actual_hours", hours_between("event_time", "arrived_at")
    )
    return examples.filter(F.col("actual_hours") <= HORIZON_HOURS)


@dataclass(frozen=True)
class ArrivalModel:
    """Predicts hours to arrival by calibrating a baseline estimate against historical outcomes.

    The baseline is the first usable of: the declared ETA, the remainder of the ship's mean passage time from its
    last port, and the travel time to its destination at its current speed. The prediction is the median of the
    actual remaining hours over training examples with a similar baseline of the same kind. This corrects for
    optimistic ETAs and indirect routes, and the median minimizes absolute error.
    """

    # Passage duration statistics per ship and departure port.
    habits: DataFrame
    # Coordinates of each declared destination, inferred from positions near arrival.
    places: DataFrame
    # Median remaining hours per baseline kind and bin, plus the global median.
    medians: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> ArrivalModel:
        passage_stats = LookupTable(
            _aggregate_passage_stats(examples), _PASSAGE_STATS_KEYS
        )
        destinations = LookupTable(
            _infer_destination_coordinates(examples), _DESTINATION_KEYS
        )
        # Leave each example's own passage out of its ship's statistics to avoid target leakage.
        with_baseline = _with_baseline_estimate(
            examples, passage_stats, destinations, leave_out=_passage_minutes()
        )
        # Round to a tenth of an hour to bound the size of the histogram.
        histogram = materialize(
            with_baseline.groupBy(
                "kind", "step", F.round("actual_hours", 1).alias("hours")
            ).count()
        )
        median = F.percentile("hours", 0.5, F.col("count")).alias("predicted_hours")
        nearby_bins = F.explode(F.sequence(F.col("step") - 1, F.col("step") + 1))
        bin_medians = (
            histogram.withColumn("step", nearby_bins)
            .groupBy("kind", "step")
            .agg(median)
        )
        return cls(
            passage_stats.table,
            destinations.table,
            bin_medians.unionByName(histogram.agg(median), allowMissingColumns=True),
        )

    def save(self, path: str) -> None:
        for table in fields(self):
            getattr(self, table.name).write.parquet(f"{path}/{table.name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ArrivalModel:
        return cls(
            *(spark.read.parquet(f"{path}/{table.name}") for table in fields(cls))
        )

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``predicted_hours`` to each observation."""
        with_baseline = _with_baseline_estimate(
            observations,
            LookupTable(self.habits, _PASSAGE_STATS_KEYS),
            LookupTable(self.places, _DESTINATION_KEYS),
        )
        calibrated = LookupTable(self.medians, ["kind", "step"]).join(with_baseline)
        global_median = (
            self.medians.filter(F.col("kind").isNull())
            .select("predicted_hours")
            .scalar()
        )
        prediction = F.coalesce(
            "predicted_hours", global_median, F.lit(HORIZON_HOURS / 2)
        )
        return calibrated.select(
            *observations.columns, prediction.alias("predicted_hours")
        )


def _passage_minutes() -> Column:
    return F.round(60 * hours_between("last_stay.event_time", "arrived_at")).cast(
        "long"
    )


def _aggregate_passage_stats(examples: DataFrame) -> DataFrame:
    last_port = F.col("last_stay.port").alias("last_port")
    passages = (
        examples.select(
            "imo", last_port, "arrived_at", _passage_minutes().alias("minutes")
        )
        .dropna()
        .distinct()
    )
    return passages.groupBy(*_PASSAGE_STATS_KEYS).agg(
        F.sum("minutes").alias("sum_minutes"), F.count("*").alias("n_passages")
    )


def _infer_destination_coordinates(examples: DataFrame) -> DataFrame:
    is_near_arrival = (
        (F.col("actual_hours") <= _NEAR_ARRIVAL_HOURS)
        & is_valid_position()
        & (F.col("destination") != "")
    )
    rounded_coords = [
        F.round(name, 1).alias(f"to_{name}") for name in ("latitude", "longitude")
    ]
    position_counts = (
        examples.filter(is_near_arrival)
        .groupBy(*_DESTINATION_KEYS, *rounded_coords)
        .count()
    )
    return get_max_row_per_key(
        position_counts, _DESTINATION_KEYS, ["count", "to_latitude", "to_longitude"]
    ).drop("count")


def _with_baseline_estimate(
    observations: DataFrame,
    passage_stats: LookupTable,
    destinations: LookupTable,
    leave_out: Column | None = None,
) -> DataFrame:
    """Add the source (``kind``) and bin (``step``) of the first usable baseline estimate."""
    enriched = passage_stats.join(
        destinations.join(observations.withColumn("last_port", F.col("last_stay.port")))
    )
    total_minutes = F.col("sum_minutes")
    n_passages = F.col("n_passages")
    if leave_out is not None:
        total_minutes = total_minutes - leave_out
        n_passages = n_passages - 1
    expected_remaining_hours = F.try_divide(
        total_minutes, 60 * n_passages
    ) - hours_between("last_stay.event_time", "event_time")
    distance_km = F.when(
        is_valid_position(),
        great_circle_km("latitude", "longitude", "to_latitude", "to_longitude"),
    )
    estimates = {
        "by_eta": hours_between("event_time", parse_iso_timestamp("eta")),
        "by_habit": F.when(expected_remaining_hours < 0, 0.0).otherwise(
            expected_remaining_hours
        ),
        "by_distance": distance_km
        / (
            KMH_PER_KNOT
            * F.coalesce(plausible_speed(at_least=3), F.lit(_DEFAULT_SPEED_KNOTS))
        ),
        "no_clue": F.lit(0.0),
    }
    valid_estimates = (
        F.when(
            F.col(kind).between(_EARLIEST_HOURS, _LATEST_HOURS),
            F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("hours")),
        )
        for kind in estimates
    )
    with_baseline = enriched.withColumns(estimates).withColumn(
        "first", F.coalesce(*valid_estimates)
    )
    bin_index = F.floor(
        _BINS_PER_SQRT_HOUR * F.sqrt(F.col("first.hours") - _EARLIEST_HOURS)
    )
    return with_baseline.select(
        *observations.columns, "first.kind", bin_index.alias("step")
    )
