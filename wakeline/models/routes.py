"""Compute the baseline path between each pair of ports and detect voyages that deviate from it.

Routes are measured relative to the great circle between their two ports. Evenly spaced gates lie perpendicular to
that line, and each voyage is reduced to its cross-track offset at each gate. Voyages are then scored gate by gate,
independently of reporting rate and without pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    to_track_offsets,
    initial_bearing,
    is_valid_position,
    distance_km,
)
from wakeline.functions.status import is_port_stay
from wakeline.operators.calls import (
    ROUTE_KEYS,
    VOYAGE_KEYS,
    get_voyage_hops,
    build_passages,
)
from wakeline.operators.lookup import LookupTable
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.timeline import Timeline, get_max_row_per_key
from wakeline.operators.tracks import exceeds_max_speed
from wakeline.session import materialize

# Baselines that a voyage can be compared with, in order of preference.
BASELINE_TYPES = ("route", "both_directions", "great_circle")

# The line between two ports is split into this many segments, with a gate at each interior boundary.
_NUM_ROUTE_SEGMENTS = 20
_PORT_PAIR_KEYS = ["port_a", "port_b"]
# Ports with identical coordinates still need a line of non-zero length to place the gates on.
_MIN_LINE_KM = 0.1


def score_voyages(
    timeline: Timeline,
    min_voyages: int = 3,
    min_tolerance_km: float = 3.0,
    anomaly_score: float = 3.0,
) -> DataFrame:
    """Return every voyage with its route deviation, the baseline used (``basis``) and an ``is_anomaly`` flag.

    The baseline at each gate is the route's median offset if it has at least ``min_voyages`` voyages. It falls back to
    the median of both directions, with the same minimum, and then to the great circle. The tolerance is twice the
    median absolute deviation (MAD), which is robust to outliers even with three voyages. It is never less than
    ``min_tolerance_km`` or the fleet-wide tolerance for a route of this length, which is much larger for routes
    without their own baseline. ``score`` is the root mean square of the offsets in units of the tolerance. A voyage
    with no gate crossings cannot be scored, and all these columns are null.
    """
    timeline = timeline.narrowed(
        "latitude", "longitude", "navigational_status", "current_port"
    )
    voyages = materialize(build_passages(timeline))
    crossings = materialize(_find_gate_crossings(timeline, voyages))
    with_baselines = crossings
    for baseline_type, keys in zip(
        BASELINE_TYPES,
        ([*_PORT_PAIR_KEYS, "gate", "forward"], [*_PORT_PAIR_KEYS, "gate"]),
    ):
        with_baselines = LookupTable(
            _compute_baseline_offsets(crossings, keys, min_voyages).toDF(
                *keys, baseline_type
            ),
            keys,
        ).join(with_baselines)

    baseline_index = (
        F.when(F.col(BASELINE_TYPES[0]).isNotNull(), 0)
        .when(F.col(BASELINE_TYPES[1]).isNotNull(), 1)
        .otherwise(2)
    )
    baseline = F.coalesce(*BASELINE_TYPES[:2])
    offset = F.abs(F.col("across") - F.coalesce(baseline["middle"], F.lit(0.0)))
    offsets = materialize(
        with_baselines.select(
            *VOYAGE_KEYS,
            "line_km",
            baseline_index.alias("basis"),
            offset.alias("offset"),
            baseline["spread"].alias("spread"),
        )
    )
    offsets = offsets.withColumns(
        {"own_path": F.col("basis") == 0, "share": F.col("offset") / F.col("line_km")}
    )
    fleet_medians = LookupTable(
        exact_quantiles(offsets, ["own_path"], "share", {"fleet_share": 0.5}),
        ["own_path"],
    )

    tolerance = F.greatest(
        2 * F.col("spread"),
        2 * F.col("fleet_share") * F.col("line_km"),
        F.lit(min_tolerance_km),
    )
    scores = (
        fleet_medians.join(offsets)
        .groupBy(*VOYAGE_KEYS)
        .agg(
            F.count("*").alias("n_gates"),
            F.get(
                F.lit(list(BASELINE_TYPES)), F.mode("basis", deterministic=True)
            ).alias("basis"),
            F.avg("offset").alias("mean_offset_km"),
            F.max("offset").alias("max_offset_km"),
            F.sqrt(F.avg(F.pow(F.col("offset") / tolerance, 2))).alias("score"),
        )
    )
    scored_voyages = (
        voyages.drop("hours").join(scores, VOYAGE_KEYS, "left").fillna({"n_gates": 0})
    )
    return scored_voyages.withColumn("is_anomaly", F.col("score") >= anomaly_score)


def _compute_baseline_offsets(
    crossings: DataFrame, keys: Sequence[str], min_voyages: int
) -> DataFrame:
    """Return the median offset and median absolute deviation of each group with at least ``min_voyages`` voyages."""
    eligible_groups = (
        crossings.groupBy(*keys)
        .count()
        .filter(F.col("count") >= min_voyages)
        .drop("count")
    )
    medians = LookupTable(
        exact_quantiles(crossings, keys, "across", {"middle": 0.5}).join(
            eligible_groups, keys
        ),
        keys,
    )
    deviations = medians.join(crossings, "inner").withColumn(
        "distance", F.abs(F.col("across") - F.col("middle"))
    )
    median_deviations = exact_quantiles(deviations, keys, "distance", {"spread": 0.5})
    return medians.table.join(median_deviations, keys).select(
        *keys, F.struct("middle", "spread")
    )


def _build_route_lines(timeline: Timeline, voyages: DataFrame) -> DataFrame:
    """Return each route's direction-independent reference line, locating ports at their most frequent stay position."""
    rounded_coords = [
        F.round(name, 2).alias(name) for name in ("latitude", "longitude")
    ]
    stay_counts = (
        timeline.rows.filter(is_port_stay() & is_valid_position())
        .groupBy("current_port", *rounded_coords)
        .count()
    )
    ports = get_max_row_per_key(
        stay_counts, ["current_port"], ["count", "latitude", "longitude"]
    )
    ports = ports.select("current_port", F.struct("latitude", "longitude"))
    return (
        voyages.select(
            *ROUTE_KEYS,
            F.least(*ROUTE_KEYS).alias(_PORT_PAIR_KEYS[0]),
            F.greatest(*ROUTE_KEYS).alias(_PORT_PAIR_KEYS[1]),
        )
        .distinct()
        .join(ports.toDF(_PORT_PAIR_KEYS[0], "start"), _PORT_PAIR_KEYS[0])
        .join(ports.toDF(_PORT_PAIR_KEYS[1], "end"), _PORT_PAIR_KEYS[1])
        .select(
            *ROUTE_KEYS,
            *_PORT_PAIR_KEYS,
            "start",
            initial_bearing(F.col("start"), F.col("end")).alias("heading"),
            F.greatest(distance_km("start", "end"), F.lit(_MIN_LINE_KM)).alias(
                "line_km"
            ),
        )
    )


def _find_gate_crossings(timeline: Timeline, voyages: DataFrame) -> DataFrame:
    """Return the cross-track offset in km (positive to the right) per voyage and gate, ignoring implausibly fast hops."""
    hops = get_voyage_hops(timeline, voyages).filter(
        ~exceeds_max_speed(F.col("hop_km"), F.col("hop_hours"))
    )
    hops = hops.select(
        "imo",
        "voyage.voyage_no",
        "voyage.from_port",
        "voyage.to_port",
        "previous",
        "latitude",
        "longitude",
    )
    hops = LookupTable(_build_route_lines(timeline, voyages), ROUTE_KEYS).join(
        hops, "inner"
    )
    endpoints = {"tail": F.col("previous"), "head": F.struct("latitude", "longitude")}
    hops = hops.withColumns(
        {
            name: to_track_offsets(F.col("start"), F.col("heading"), point)
            for name, point in endpoints.items()
        }
    )

    tail_pos, head_pos = (
        F.col(name)["along"] * _NUM_ROUTE_SEGMENTS / F.col("line_km")
        for name in endpoints
    )
    first_gate = F.greatest(F.floor(F.least(tail_pos, head_pos)) + 1, F.lit(1))
    last_gate = F.least(
        F.floor(F.greatest(tail_pos, head_pos)), F.lit(_NUM_ROUTE_SEGMENTS - 1)
    )
    crossings = hops.withColumn(
        "gate",
        F.explode(
            F.when(
                first_gate <= last_gate,
                F.sequence(first_gate, last_gate).cast("array<int>"),
            )
        ),
    )
    hop_fraction = (F.col("gate") - tail_pos) / (head_pos - tail_pos)
    cross_track_km = (1 - hop_fraction) * F.col("tail.across") + hop_fraction * F.col(
        "head.across"
    )
    is_forward = (F.col("from_port") == F.col(_PORT_PAIR_KEYS[0])).alias("forward")
    return crossings.groupBy(
        *VOYAGE_KEYS, *_PORT_PAIR_KEYS, "line_km", "gate", is_forward
    ).agg(F.avg(cross_track_km).alias("across"))
