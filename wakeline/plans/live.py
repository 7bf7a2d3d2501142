"""Streaming jobs that update the live views until all available input in a data directory is processed.

Rerunning a job with the same ``out`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.reports import flatten_archive
from wakeline.plans import inputs
from wakeline.session import resolve_output_dir
from wakeline.sources.tables import stream_table
from wakeline.streaming import live
from wakeline.streaming.expiry import STATE_TTL_HOURS


def stream_latest_positions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each ship's latest position from the bronze log. Late reports never overwrite newer ones.

    Only reports with an IMO number, an event time and a valid position are used. Ships never expire from the view.
    """
    return _run_view_to_completion(
        live.LatestPositions,
        stream_table(spark, data_dir, "bronze_log", costly=True),
        out,
    )


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    memory_hours: float = STATE_TTL_HOURS,
) -> DataFrame:
    """Deduplicate topic messages, dropping the unchanged reports that every poll resends.

    Duplicates have a byte-identical key and value on the same UTC date, so a stationary ship keeps one message per
    day as a heartbeat. ``memory_hours`` is the state TTL; it bounds state size without affecting the results.
    """
    messages_df = stream_table(spark, data_dir, "topic_messages")
    return _run_view_to_completion(
        live.DistinctMessages, messages_df, out, memory_hours=memory_hours
    )


def stream_status_counts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    memory_hours: float = STATE_TTL_HOURS,
) -> DataFrame:
    """Count reports and ships per status and hour, routing late reports to a separate output.

    A report is late if it was ingested more than two hours after its event time. This depends only on the row, so a
    backfill gives the same counts as the live run. Unknown statuses map to -1. ``memory_hours`` is the state TTL; it
    bounds state size without affecting the results.
    """
    bronze_df = stream_table(spark, data_dir, "bronze_log", costly=True)
    return _run_view_to_completion(
        live.StatusCounts, bronze_df, out, memory_hours=memory_hours
    )


def stream_port_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit an event for every port arrival and departure.

    A ship is in a port when it is moored or at anchor there, and at sea when it is under way; other statuses are
    ignored. Late reports are applied in event time order, and any events they invalidate are retracted.
    """
    return _run_view_to_completion(
        live.PortEvents, stream_table(spark, data_dir, "position_history"), out
    )


def stream_port_traffic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count the ships at anchor or moored at each port over a six-hour sliding window.

    The window slides by one hour and distinct counts are exact. A late report updates all six of its windows,
    regardless of their age.
    """
    return _run_view_to_completion(
        live.PortTraffic, stream_table(spark, data_dir, "position_history"), out
    )


def stream_tracking_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sessionize each ship's reports into periods of continuous coverage, with start and end times.

    A gap of more than three hours ends a session. Open sessions are included, and a late report that fills a gap
    merges the two sessions.
    """
    return _run_view_to_completion(
        live.TrackingSessions, _reports(spark, data_dir), out
    )


def stream_distress_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Emit daily alerts for ships that are not under command, aground or in distress.

    A ship repeats its status every few minutes, so only the first report per ship, status and day raises an alert.
    The nearest port is included if it is within 200 km.
    """
    return _run_view_to_completion(
        live.DistressAlerts,
        _reports(spark, data_dir),
        out,
        ports=inputs.ports(spark, data_dir),
    )


def stream_destination_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect changes to each ship's declared destination and flag those made while under way.

    The comparison ignores case and spaces, and empty destinations are skipped. A change under way indicates a
    diversion, while a change in port indicates the next voyage.
    """
    return _run_view_to_completion(
        live.DestinationChanges, _reports(spark, data_dir), out
    )


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_archive(stream_table(spark, data_dir, "position_reports"))


def _run_view_to_completion(
    view_cls: type, source: DataFrame, out: str | None, **options
) -> DataFrame:
    out = resolve_output_dir(source.sparkSession, out, view_cls.__name__)
    return view_cls(source.sparkSession, f"{out}/table", **options).catch_up(
        source, f"{out}/checkpoint"
    )
