"""Detect shipping lanes from all vessel tracks, regardless of origin and destination.

Evenly spaced meridians and parallels serve as gates. Each hop of a moving vessel is reduced to its gate crossings,
which are clustered around density peaks along each gate. Each cluster is a cross-section of a lane. Two sections are
linked when most of the vessels in each pass directly from one to the other, so a lane ends where traffic merges or
splits, and a strait shared by many routes is a single lane with all of their vessels.
The two directions are treated as separate lanes, because opposing traffic is often separated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import (
    KM_PER_DEGREE,
    KMH_PER_KNOT,
    MAX_KNOTS,
    distance_km,
    longitude_delta,
    wrap_longitude,
)
from wakeline.functions.instants import hours_between
from wakeline.operators.graphs import connected_components
from wakeline.operators.lookup import LookupTable
from wakeline.operators.spells import MAX_GAP_HOURS
from wakeline.operators.timeline import Timeline
from wakeline.sources.scratch import materialize_to_scratch

# A gate is identified by its orientation (meridian or parallel), its index and the crossing direction.
_GATE_KEYS = ["is_meridian", "gate", "rising"]
# Histogram bins per step (the spacing between gates). A peak is the densest bin within half a step.
_BINS_PER_STEP = 8
_MIN_KNOTS = 3
# Two sections are linked if their transitions make up this share of both the first's outflow and the second's inflow.
_MIN_LINK_SHARE = 0.6
# 80% of vessels pass within this many standard deviations on either side of the centre line.
_HALF_WIDTH = 1.28


def find_lanes(
    timeline: Timeline, step_degrees: float = 0.25, min_passages: int = 2
) -> DataFrame:
    """Return one row per lane: ``lane_id``, ``n_vessels``, ``n_passages``, ``length_km``, ``width_km`` and ``points``.

    Gates are ``step_degrees`` apart, and a section needs at least ``min_passages`` crossings. ``n_vessels`` counts the
    distinct vessels anywhere on the lane, and ``n_passages`` is the mean number of crossings per section. The width
    covers about 80% of the crossings. The centre line is a list of [longitude, latitude] in the direction of travel.
    Longitudes continue past +/-180 across the antimeridian, so that web maps draw a continuous line.
    """
    timeline = timeline.narrowed("latitude", "longitude")
    crossings = materialize_to_scratch(
        _find_gate_crossings(timeline, round(360 / step_degrees))
    )
    section_by_bin = LookupTable(_assign_bins_to_peaks(crossings), [*_GATE_KEYS, "bin"])
    crossings = materialize_to_scratch(section_by_bin.join(crossings, "inner"))
    sections = LookupTable(_summarize_sections(crossings, min_passages), ["section"])
    section_crossings = materialize_to_scratch(
        sections.join(crossings, "semi").select("imo", "event_time", "section")
    )

    links = materialize_to_scratch(_link_sections(timeline, section_crossings))
    lane_by_section = LookupTable(
        connected_components(links).toDF("section", "lane_id"), ["section"]
    )
    vessel_counts = (
        lane_by_section.join(section_crossings, "inner")
        .groupBy("lane_id")
        .agg(F.count_distinct("imo").alias("n_vessels"))
    )
    linked_sections = sections.table.join(lane_by_section.table, "section").join(
        links.toDF("section", "next"), "section", "left"
    )
    # The collected list is bounded: a lane has at most one section per gate and peak, regardless of vessel count.
    lanes = linked_sections.groupBy("lane_id").agg(
        F.round(F.avg("n_passages")).cast("long").alias("n_passages"),
        F.avg("width_km").alias("width_km"),
        F.map_from_entries(
            F.collect_list(
                F.struct("section", F.struct("next", "latitude", "longitude"))
            )
        ).alias("at"),
    )
    lanes = lanes.join(vessel_counts, "lane_id").select(
        "*", F.explode(F.array(_build_centre_line(F.col("at")))).alias("line")
    )
    segment_lengths = F.transform(
        "line",
        lambda point, i: F.coalesce(
            distance_km(point, F.get("line", i + 1)), F.lit(0.0)
        ),
    )
    return lanes.select(
        "lane_id",
        "n_vessels",
        "n_passages",
        F.aggregate(segment_lengths, F.lit(0.0), lambda total, km: total + km).alias(
            "length_km"
        ),
        "width_km",
        F.transform(
            "line", lambda point: F.array(point["longitude"], point["latitude"])
        ).alias("points"),
    )


def _find_gate_crossings(timeline: Timeline, n_meridians: int) -> DataFrame:
    """Return the position, time and perpendicularity of each gate crossing by a plausible hop of a moving vessel."""
    step = 360 / n_meridians
    knots = F.col("hop_km") / F.col("hop_hours") / KMH_PER_KNOT
    hops = timeline.hops().filter(
        knots.between(_MIN_KNOTS, MAX_KNOTS) & (F.col("hop_hours") <= MAX_GAP_HOURS)
    )
    x = F.col("previous.longitude")
    y = F.col("previous.latitude")
    dx = longitude_delta(x, F.col("longitude"))
    dy = F.col("latitude") - y
    stacked_axes = F.stack(
        F.lit(2), F.lit(True), x, dx, y, dy, F.lit(False), y, dy, x, dx
    )
    hops = hops.select(
        "imo",
        F.unix_micros("previous.event_time").alias("since"),
        F.unix_micros("event_time").alias("until"),
        stacked_axes.alias("is_meridian", "start", "through", "beside", "along"),
    )

    endpoint_cells = [
        F.floor(coord / step)
        for coord in (F.col("start"), F.col("start") + F.col("through"))
    ]
    crossed_gates = F.when(
        endpoint_cells[0] != endpoint_cells[1],
        F.sequence(F.least(*endpoint_cells) + 1, F.greatest(*endpoint_cells)),
    )
    hop_fraction = (F.col("gate") * step - F.col("start")) / F.col("through")
    crossing_coord = F.col("beside") + hop_fraction * F.col("along")
    is_meridian = F.col("is_meridian")
    crossing_coord = F.when(is_meridian, crossing_coord).otherwise(
        wrap_longitude(crossing_coord)
    )
    gate = F.when(is_meridian, F.pmod("gate", F.lit(n_meridians))).otherwise(
        F.col("gate")
    )
    elapsed_micros = (hop_fraction * (F.col("until") - F.col("since"))).cast("long")
    return hops.withColumn("gate", F.explode(crossed_gates)).select(
        "imo",
        F.timestamp_micros(F.col("since") + elapsed_micros).alias("event_time"),
        "is_meridian",
        gate.alias("gate"),
        (F.col("through") > 0).alias("rising"),
        F.floor(crossing_coord / step * _BINS_PER_STEP).alias("bin"),
        F.when(is_meridian, crossing_coord).otherwise(gate * step).alias("latitude"),
        F.when(is_meridian, wrap_longitude(gate * step))
        .otherwise(crossing_coord)
        .alias("longitude"),
        (F.abs("through") / F.hypot("through", "along")).alias("squareness"),
    )


def _assign_bins_to_peaks(crossings: DataFrame) -> DataFrame:
    """Assign each bin to the section of its gate's nearest peak within one step. Each gate's window has few bins."""
    gate_window = Window.partitionBy(*_GATE_KEYS).orderBy("bin")
    peak_radius = _BINS_PER_STEP // 2
    bin_index = F.col("bin")
    bins = crossings.groupBy(*_GATE_KEYS, "bin").count()
    bins = bins.withColumn(
        "height",
        F.struct(F.sum("count").over(gate_window.rangeBetween(-1, 1)), "count", "bin"),
    )
    local_max = F.max("height").over(
        gate_window.rangeBetween(-peak_radius, peak_radius)
    )
    bins = bins.withColumn("peak", F.when(F.col("height") == local_max, bin_index))
    previous_peak = F.max("peak").over(gate_window.rangeBetween(-_BINS_PER_STEP, 0))
    next_peak = F.min("peak").over(gate_window.rangeBetween(0, _BINS_PER_STEP))
    bins = bins.withColumn(
        "peak",
        F.when(next_peak - bin_index < bin_index - previous_peak, next_peak).otherwise(
            F.coalesce(previous_peak, next_peak)
        ),
    )
    return bins.filter(F.col("peak").isNotNull()).select(
        *_GATE_KEYS, "bin", F.xxhash64(*_GATE_KEYS, "peak").alias("section")
    )


def _summarize_sections(crossings: DataFrame, min_passages: int) -> DataFrame:
    """Return the centre, width and crossing count of sections whose traffic is roughly perpendicular to the gate."""
    east_west_stddev = F.stddev_pop("longitude") * F.cos(F.radians(F.avg("latitude")))
    sections = crossings.groupBy("section").agg(
        F.count("*").alias("n_passages"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.hypot(F.stddev_pop("latitude"), east_west_stddev).alias("spread"),
        F.avg("squareness").alias("squareness"),
    )
    width = 2 * _HALF_WIDTH * KM_PER_DEGREE * F.col("spread") * F.col("squareness")
    valid_sections = sections.filter(
        (F.col("n_passages") >= min_passages) & (F.col("squareness") >= 0.7)
    )
    return valid_sections.select(
        "section", "n_passages", "latitude", "longitude", width.alias("width_km")
    )


def _link_sections(timeline: Timeline, crossings: DataFrame) -> DataFrame:
    """Return the edges (a, b) between consecutive lane sections. Each has at most one predecessor and one successor."""
    lagged = timeline.slicing.with_previous(
        crossings, "before", F.struct("section", "event_time"), ties=["section"]
    )
    is_transition = (F.col("before.section") != F.col("section")) & (
        hours_between("before.event_time", "event_time") <= MAX_GAP_HOURS
    )
    transitions = (
        lagged.filter(is_transition)
        .groupBy(F.col("before.section").alias("a"), F.col("section").alias("b"))
        .count()
    )
    max_traffic = F.greatest(
        *(F.sum("count").over(Window.partitionBy(end)) for end in ("a", "b"))
    )
    transition_shares = transitions.withColumn("share", F.col("count") / max_traffic)
    return transition_shares.filter(
        (F.col("share") >= _MIN_LINK_SHARE) & (F.col("count") > 1)
    ).select("a", "b")


def _build_centre_line(section_map: Column) -> Column:
    """Order a lane's section centres, starting at the section with no predecessor, or at the lowest ID in a cycle."""
    section_ids = F.map_keys(section_map)
    first_id = F.coalesce(
        F.array_min(F.array_except(section_ids, F.map_values(section_map)["next"])),
        F.array_min(section_ids),
    )

    def append_next_point(line: Column, _: Column) -> Column:
        last_point = F.element_at(line, -1)
        next_point = section_map[last_point["next"]]
        n_wraps = F.round((last_point["longitude"] - next_point["longitude"]) / 360)
        return F.array_append(
            line,
            next_point.withField("longitude", next_point["longitude"] + 360 * n_wraps),
        )

    initial_line = F.array(section_map[first_id]).cast(
        "array<struct<next: bigint, latitude: double, longitude: double>>"
    )
    return F.aggregate(
        F.slice(section_ids, 2, F.size(section_ids)), initial_line, append_next_point
    )
