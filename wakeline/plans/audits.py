"""Data quality audits of the inputs that other jobs assume to be valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import audits
from wakeline.operators.reports import parse_reports
from wakeline.plans import inputs
from wakeline.sources.tables import read_table


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing messages and key skew (the busiest ship's share) for each topic partition.

    Bronze can only be complete if the topic is, and an offset gap is the only evidence of a lost message.
    """
    return audits.audit_partitions(read_table(spark, data_dir, "topic_messages"))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ship's bronze reports whose timestamp is missing or comes from a reset or fast clock.

    A report that appears more than 30 days old at ingestion indicates a clock reset. A timestamp over a minute in
    the future prevents newer reports from being selected as the ship's latest.
    """
    return audits.clock_faults(
        parse_reports(inputs.bronze(spark, data_dir), keep=["created_at"])
    )


def ship_number_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid IMO numbers and count the distinct vessel names reported for each number.

    No job rejects a ship for failing these checks, so this audit is where mistyped and fabricated numbers surface.
    """
    return audits.ship_number_checks(inputs.history(spark, data_dir))


def status_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a ship's speed contradicts its status, which also makes its current port wrong.

    An interval must last at least two hours, either at three knots or more while moored or at anchor, or below half
    a knot while under way.
    """
    return audits.status_contradictions(inputs.load_timeline(spark, data_dir))


def destination_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each ship arrived at its declared destination.

    This indicates which entries on the arrivals board are reliable.
    """
    return audits.destination_reliability(inputs.load_timeline(spark, data_dir))


def mooring_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed mooring locations and check them against the ports table.

    Returns one row per 0.1-degree grid cell. Hours moored with no listed port within 5 km suggest that a port is
    missing or has incorrect coordinates.
    """
    return audits.mooring_places(
        inputs.history(spark, data_dir), inputs.ports(spark, data_dir)
    )
