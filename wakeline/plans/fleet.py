"""Jobs that build the map data, the ship list and fleet summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import fleet, spells
from wakeline.plans import inputs
from wakeline.session import resolve_output_dir
from wakeline.sources.stores import publish

# Example IMO number and search strings. The CLI has no defaults for these arguments.
DEFAULT_IMO = 1999997
DEFAULT_SEARCH_TEXTS = ("star", "STAR", "É", "%", "o_2", "")


def export_map_data(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the position history and each ship's latest position as JSON, and return the history as read back.

    Rows are sorted by timestamp string, descending, to match the map. Each row includes its marker colour, its row
    number in that order and an ``is_latest`` flag. Null fields are written so that all records have the same keys.
    """
    out = resolve_output_dir(spark, out, "map")
    export_df = fleet.build_map_export(inputs.history(spark, data_dir))
    publish(export_df.filter("is_latest"), f"{out}/latest", file_format="json")
    return publish(export_df, f"{out}/history", file_format="json")


def fleet_overview(
    spark: SparkSession, data_dir: str, search_text: str = ""
) -> DataFrame:
    """Return the ship list sorted by name, with each ship's latest position, marker, ETA, destination and badge.

    Names use a case-insensitive dictionary collation. Missing strings default to 'N/A' and a missing course to north,
    so the rows are ready for display. If ``search_text`` is given, only matching ships are returned.
    """
    return fleet.build_ship_list(inputs.history(spark, data_dir), search_text)


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ships into one marker per map tile and zoom level, for fleets too large to render individually.

    Each marker has the mean position of the ships in its tile and their counts by status class.
    """
    return fleet.marker_clusters(inputs.history(spark, data_dir))


def vessel_trails(
    spark: SparkSession, data_dir: str, imo: int | None = None
) -> DataFrame:
    """Return each ship's past positions, newest first, excluding its current position.

    All points within about a metre of the current position are excluded because the ship's marker covers them. Rows
    are ordered by event time, nulls last. If ``imo`` is given, only that ship's rows are read.
    """
    return fleet.build_trails(inputs.history(spark, data_dir), imo)


def trail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored points in total, per ship and per trail, to estimate the map's rendering load.

    A stationary ship has many points but an empty trail.
    """
    return fleet.trail_counts(inputs.history(spark, data_dir))


def position_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored position as display strings for its detail card.

    Speed and course have no trailing zeros, coordinates have six decimals, and missing values become 'N/A'.
    Sentinel values for unknown data, such as 102.3 knots, are shown as reported.
    """
    return fleet.format_detail_cards(inputs.history(spark, data_dir, costly=True))


def latest_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's latest row by event time, with a flag for ships that have stopped reporting.

    Event time order can differ from timestamp string order when a ship changes its UTC offset. A ship is flagged
    ``silent`` if its latest row is more than 24 hours older than the latest in the table, or has a null event time.
    """
    return fleet.get_latest_by_event_time(inputs.history(spark, data_dir))


def vessel_history(
    spark: SparkSession, data_dir: str, imo: int = DEFAULT_IMO
) -> DataFrame:
    """Return the full stored history of one ship, newest first.

    Includes duplicates and rows without a position or event time. Null event times sort last.
    """
    return fleet.get_ship_history(inputs.history(spark, data_dir), imo)


def search_vessels(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = DEFAULT_SEARCH_TEXTS
) -> DataFrame:
    """For each string in ``texts``, find the ships whose current name contains it.

    Matching is case-insensitive and literal, so '%' and '_' are not wildcards. Former names do not match, and the
    empty string matches every ship.
    """
    return fleet.search(inputs.history(spark, data_dir), texts)


def distinct_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ship in the history or the report archive, with row counts and first and last seen times.

    A ship with reports but no history has yet to be backfilled.
    """
    return fleet.list_known_ships(
        inputs.history(spark, data_dir), inputs.read_reports(spark, data_dir)
    )


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of ship names, so that renamed ships can be traced.

    Returns one row per consecutive run of a name, valid until the next begins. Reverting to an old name starts a new
    version. Empty names are skipped because they are data errors rather than name changes.
    """
    return spells.build_name_history(inputs.load_timeline(spark, data_dir))


def fleet_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ships by status class at the end of each day.

    Each ship is counted once per day using its last report, and is omitted on days without reports. The class 'all'
    holds the daily total.
    """
    return fleet.summarize_daily_status(inputs.history(spark, data_dir))


def inbound_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an arrivals board that counts the ships under way to each destination by ETA.

    The reference time is the latest event time in the table. Ships with no report for more than 24 hours are
    excluded. Separate counts cover ships that have no ETA, are overdue, or are due within 24 hours.
    """
    return fleet.build_arrivals_board(inputs.history(spark, data_dir))
