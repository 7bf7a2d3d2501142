"""Jobs for port calls, voyages and port network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import calls, network
from wakeline.plans import inputs
from wakeline.session import resolve_output_dir
from wakeline.sources.stores import publish


def port_calls(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the port calls table, with each ship's arrival and departure time at each port.

    A call is a sequence of a ship's moored or at-anchor reports at one port with no gap longer than 12 hours.
    Intervening under-way reports do not end it, so moving from the anchorage to a berth counts as one call.
    """
    return publish(
        calls.port_calls(inputs.load_timeline(spark, data_dir)),
        f"{resolve_output_dir(spark, out, 'calls')}/port_calls",
    )


def port_stay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and stay duration statistics per port.

    Laid-up ships skew the durations, so the exact median and 90th percentile are reported alongside the mean.
    """
    return calls.compute_stay_statistics(
        calls.port_calls(inputs.load_timeline(spark, data_dir))
    )


def anchorage_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion per port and day: how many ships waited at anchor for a berth, and for how long.

    The wait is the time from a call's first report to its first moored report. Calls that never moored are excluded;
    calls that moored immediately have a wait of zero.
    """
    return calls.anchorage_waits(
        calls.port_calls(inputs.load_timeline(spark, data_dir))
    )


def port_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent ships per port and day, and the time of the peak.

    A ship counts as present from the first to the last report of its call, including the days in between. The peak
    indicates the required berth and anchorage capacity.
    """
    return calls.compute_peak_occupancy(
        calls.port_calls(inputs.load_timeline(spark, data_dir))
    )


def voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ship's port-to-port voyages, with duration and distance sailed.

    A voyage connects two consecutive calls at different ports. Distance is summed along the track, excluding
    segments with an implied speed above 60 knots. The point count indicates track coverage.
    """
    return calls.build_voyages(inputs.load_timeline(spark, data_dir))


def port_to_port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet's origin-destination matrix, with median passage times.

    Returns one row per observed directed port pair, with its share of all departures from the origin port.
    """
    return calls.aggregate_port_flows(
        calls.build_passages(inputs.load_timeline(spark, data_dir))
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared ETAs with actual arrival times.

    Each call is compared with the latest ETA sent after the previous call and 6 to 48 hours before arrival, which
    is early enough for port planning. A positive error means the ship was late.
    """
    return calls.compute_eta_errors(inputs.load_timeline(spark, data_dir))


def port_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ports as hubs, giving more weight to traffic from important ports.

    The score is the port's PageRank in the voyage graph; all scores sum to 1.
    """
    return network.compute_port_importance(
        calls.build_passages(inputs.load_timeline(spark, data_dir))
    )


def fastest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest paths over observed passages from the five busiest ports to every reachable port.

    Each edge is weighted by its median passage time, and time in port is excluded. Follow ``via_port`` backwards
    to reconstruct the full path.
    """
    return network.find_fastest_connections(inputs.load_timeline(spark, data_dir))
