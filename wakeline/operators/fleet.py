"""Fleet state queries for the map and its ship list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import display
from wakeline.functions.columns import evaluate_once, unicode_lower
from wakeline.functions.geo import (
    is_valid_position,
    mercator_tile,
    is_within_mercator_bounds,
    within_box,
)
from wakeline.functions.instants import hours_between, parse_iso_timestamp, utc_date
from wakeline.functions.status import (
    STATIONARY_CODES,
    STATUS_CLASSES,
    is_under_way,
    status_class,
    status_label,
)
from wakeline.operators.lookup import LookupTable
from wakeline.operators.ports import BoxIndex
from wakeline.operators.slicing import SlicePlan, with_global_row_number
from wakeline.operators.timeline import get_max_row_per_key, filter_timed_rows
from wakeline.schemas import SILVER_COLUMNS
from wakeline.session import BROADCAST_BYTES, materialize

# Positions that differ by less than this (about a metre) on both axes are treated as equal.
SAME_POSITION_TOLERANCE_DEGREES = 0.00001
# Estimated size of a row number and a flag in the broadcast hash table.
_BROADCAST_BYTES_PER_SHIP = 48

_DETAIL_COLUMNS = SILVER_COLUMNS[1:]
# The map picks a ship's latest row by comparing timestamp strings lexicographically.
MAP_SORT_COLUMNS = [
    "time_stamp",
    *(name for name in _DETAIL_COLUMNS if name != "time_stamp"),
]


def get_latest_by_timestamp_text(
    history: DataFrame, columns: Sequence[str] = _DETAIL_COLUMNS
) -> DataFrame:
    """Return each ship's latest row by timestamp string; rows with a null imo form one group.

    Sort keys after the last of the requested ``columns`` cannot affect the result, so they are pruned.
    """
    sort_columns = MAP_SORT_COLUMNS[: max(map(MAP_SORT_COLUMNS.index, columns)) + 1]
    return get_max_row_per_key(history, ["imo"], sort_columns).select("imo", *columns)


def get_latest_by_event_time(history: DataFrame, silent_hours: float = 24) -> DataFrame:
    """Return each ship's latest row by event time, flagging ships with no recent report as ``silent``."""
    with_event_time = history.withColumn(
        "event_time", parse_iso_timestamp("time_stamp")
    )
    latest = materialize(
        get_max_row_per_key(with_event_time, ["imo"], ["event_time", *_DETAIL_COLUMNS])
    )
    max_event_time = latest.agg(F.max("event_time")).scalar()
    is_silent = F.coalesce(
        hours_between("event_time", max_event_time) > silent_hours, F.lit(True)
    )
    return latest.select(*SILVER_COLUMNS, "event_time", is_silent.alias("silent"))


def sort_newest_first(
    history: DataFrame, tiebreak_columns: Sequence[str] = ()
) -> DataFrame:
    """Sort all rows in map order (timestamp string descending) and number them as ``sort_no``."""
    sort_order = [
        F.desc(name)
        for name in ("time_stamp", "imo", *MAP_SORT_COLUMNS[1:], *tiebreak_columns)
    ]
    return with_global_row_number(history, "sort_no", sort_order).select(
        "sort_no", *history.columns
    )


def build_map_export(history: DataFrame) -> DataFrame:
    """Return all rows in map order with their marker colour, flagging each ship's first row as ``is_latest``.

    Only the sort scans the history. Each ship's first row number comes from the materialized sort and is broadcast-joined
    back, preserving row order. If there are too many ships to broadcast, their latest rows are merged in by row number.
    Neither strategy depends on the input partitioning, which can differ between scans.
    """
    ordered = sort_newest_first(history)
    latest_flags = materialize(
        ordered.groupBy("imo").agg(
            F.min("sort_no").alias("sort_no"), F.lit(True).alias("is_latest")
        )
    )
    if latest_flags.count() * _BROADCAST_BYTES_PER_SHIP <= BROADCAST_BYTES.get(
        history.sparkSession
    ):
        ordered = ordered.join(F.broadcast(latest_flags.drop("imo")), "sort_no", "left")
    else:
        row_numbers = latest_flags.withColumnRenamed("imo", "_imo").hint("merge")
        latest = (
            get_latest_by_timestamp_text(ordered)
            .join(row_numbers, F.col("imo").eqNullSafe(F.col("_imo")))
            .drop("_imo")
        )
        merged = (
            materialize(latest)
            .unionByName(ordered, allowMissingColumns=True)
            .repartitionByRange("sort_no")
        )
        # Deduplicate on sort_no, keeping the flagged row. The window adds no shuffle and re-sorts each range partition.
        rank = F.row_number().over(
            Window.partitionBy("sort_no").orderBy(F.desc("is_latest"))
        )
        ordered = materialize(
            merged.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
        )
    return ordered.select(
        "sort_no",
        *SILVER_COLUMNS,
        display.marker_color().alias("color"),
        F.col("is_latest").isNotNull().alias("is_latest"),
    )


def in_name_order(ships: DataFrame) -> DataFrame:
    """Number ships by name as ``list_no``, using Unicode collation so that 'élan' precedes 'Zed'."""
    sort_key = F.collate(_searchable_name(), "UNICODE")
    return with_global_row_number(
        ships, "list_no", [sort_key, F.asc_nulls_last("imo")]
    ).select("list_no", *ships.columns)


def build_ship_list(history: DataFrame, search_text: str = "") -> DataFrame:
    """Build the map's ship list in name order, optionally filtered to current names containing ``search_text``."""
    latest = get_latest_by_timestamp_text(history, MAP_SORT_COLUMNS[:-1])
    if search_text:
        latest = latest.filter(
            _searchable_name().contains(unicode_lower(F.lit(search_text)))
        )
    return in_name_order(latest).select(
        "list_no",
        "imo",
        "vessel_name",
        "latitude",
        "longitude",
        display.marker_rotation().alias("rotation"),
        display.fill_missing_text("eta").alias("eta"),
        display.fill_missing_text("destination").alias("destination"),
        display.fill_missing_text("navigational_status").alias("status"),
        display.marker_color().alias("color"),
        display.badge_name().alias("badge"),
    )


def marker_clusters(
    history: DataFrame, zoom_levels: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Aggregate the latest positions by web map tile, so a view draws one marker per tile instead of per ship.

    Each cluster has its ships' mean position and counts by status class. ``imo`` is set only for single-ship clusters.
    """
    latest = get_latest_by_timestamp_text(
        history.filter(F.col("imo").isNotNull()),
        ["latitude", "longitude", "navigational_status"],
    )
    tiles = (
        F.struct(F.lit(zoom).alias("zoom"), *mercator_tile(zoom))
        for zoom in zoom_levels
    )
    return (
        latest.filter(is_within_mercator_bounds())
        .select("*", F.inline(F.array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("n_vessels"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            *(
                F.count_if(status_class() == name).alias(f"n_{name}")
                for name in STATUS_CLASSES
            ),
            F.when(F.count("*") == 1, F.min("imo")).alias("imo"),
        )
    )


def search(history: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return one row per search term and ship whose current name contains it (literal, case-insensitive match)."""
    ships = get_latest_by_timestamp_text(
        history, ["vessel_name", "time_stamp", "latitude", "longitude"]
    )
    distinct_terms = F.array(*map(F.lit, dict.fromkeys(search_terms))).cast(
        "array<string>"
    )
    candidates = ships.withColumn("_name", _searchable_name()).select(
        F.explode(distinct_terms).alias("search_text"), "*"
    )
    return candidates.filter(
        F.col("_name").contains(unicode_lower("search_text"))
    ).drop("_name")


def format_detail_cards(history: DataFrame) -> DataFrame:
    """Format each row as the display strings and colours of its pop-up card."""
    return history.select(
        "imo",
        "vessel_name",
        display.fill_missing_text("time_stamp").alias("date_time"),
        *(
            display.fill_missing_text(name).alias(name)
            for name in ("eta", "current_port", "destination")
        ),
        display.fill_missing_text("navigational_status").alias("status"),
        display.format_measurement("speed", " kts").alias("speed_text"),
        display.format_measurement("course", "°").alias("course_text"),
        display.format_coordinate("latitude").alias("lat_text"),
        display.format_coordinate("longitude").alias("lon_text"),
        display.badge_background().alias("badge_bg"),
        display.badge_foreground().alias("badge_fg"),
    )


def get_ship_history(history: DataFrame, imo: int) -> DataFrame:
    """Return all rows for one ship, numbered as ``seq`` by descending event time."""
    ship_rows = history.filter(F.col("imo") == imo).withColumn(
        "event_time", parse_iso_timestamp("time_stamp")
    )
    sort_order = [F.desc(name) for name in ("event_time", *_DETAIL_COLUMNS)]
    return with_global_row_number(ship_rows, "seq", sort_order).select(
        "seq", *ship_rows.columns
    )


def with_trail_flag(history: DataFrame) -> DataFrame:
    """Drop rows with a null imo and add ``on_trail``, which is false for rows at the ship's latest position."""
    ships = history.filter(F.col("imo").isNotNull())
    latest = get_latest_by_timestamp_text(ships, ["latitude", "longitude"]).toDF(
        "imo", "_latitude", "_longitude"
    )
    is_same_position = within_box(
        "latitude",
        "longitude",
        "_latitude",
        "_longitude",
        SAME_POSITION_TOLERANCE_DEGREES,
    )
    return (
        LookupTable(latest, ["imo"])
        .join(ships)
        .select(
            *history.columns, (~is_same_position.eqNullSafe(True)).alias("on_trail")
        )
    )


def with_recency_rank(df: DataFrame) -> DataFrame:
    """Number each ship's silver rows as ``seq`` by descending event time, nulls last."""
    df, slice_plan = SlicePlan.plan_apart(
        df.withColumn("event_time", parse_iso_timestamp("time_stamp")),
        ["imo"],
        ["event_time", *_DETAIL_COLUMNS],
    )
    return slice_plan.with_row_number(df, "seq", descending=True).select(
        "imo", "seq", *_DETAIL_COLUMNS
    )


def build_trails(history: DataFrame, imo: int | None = None) -> DataFrame:
    """Return past positions, newest first and excluding the current position, for all ships or the given ``imo``."""
    return with_recency_rank(
        with_trail_flag(_filter_by_imo(history, imo)).filter("on_trail")
    )


def build_markers_and_trails(history: DataFrame, imo: int | None = None) -> DataFrame:
    """Return the map marker (``seq`` 0) and trail points with their colours, for all ships or the given ``imo``."""
    markers = get_latest_by_timestamp_text(_filter_by_imo(history, imo)).withColumn(
        "seq", F.lit(0).cast("long")
    )
    return (
        build_trails(history, imo)
        .unionByName(markers)
        .withColumn("color", display.marker_color())
    )


def trail_counts(history: DataFrame) -> DataFrame:
    """Count the points and trail points per ship, and add the table's total row count."""
    counts = (
        with_trail_flag(history)
        .groupBy("imo")
        .agg(
            F.count("*").alias("n_points"),
            F.count_if("on_trail").alias("n_trail_points"),
        )
    )
    return counts.withColumn("n_total", history.agg(F.count("*")).scalar())


def list_known_ships(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Return every ship in either table, with its row count in each and its first and last event time."""
    combined = history.select(
        "imo", "time_stamp", F.lit(True).alias("stored")
    ).unionByName(reports.select("imo", "time_stamp", F.lit(False).alias("stored")))
    return (
        combined.filter(F.col("imo").isNotNull())
        .select(
            "imo",
            "stored",
            evaluate_once(parse_iso_timestamp("time_stamp")).alias("event_time"),
        )
        .groupBy("imo")
        .agg(
            F.count_if("stored").alias("n_history"),
            F.count_if(~F.col("stored")).alias("n_reports"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def find_ships_in_port(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the ships last reported at anchor or moored near a port, along with that port."""
    latest = get_max_row_per_key(
        filter_timed_rows(reports.filter(is_valid_position())),
        ["imo"],
        ["event_time", "latitude", "longitude", "status_code"],
    )
    with_port = BoxIndex(ports).nearest(
        latest.filter(F.col("status_code").isin(*STATIONARY_CODES))
    )
    return with_port.filter(F.col("port").isNotNull()).select(
        "imo",
        "event_time",
        status_label("status_code").alias("status"),
        "port.city",
        "port.country",
        "port.distance_km",
    )


def summarize_daily_status(history: DataFrame) -> DataFrame:
    """Count ships per day by end-of-day status class, with an 'all' total and each class's share."""
    with_day = filter_timed_rows(history).withColumn("day", utc_date("event_time"))
    end_of_day = get_max_row_per_key(
        with_day, ["imo", "day"], ["event_time", "navigational_status"]
    )
    counts = (
        end_of_day.select(
            "day",
            F.explode(F.array(status_class(), F.lit("all"))).alias("status_class"),
        )
        .groupBy("day", "status_class")
        .agg(F.count("*").alias("n_vessels"))
    )
    return counts.withColumn(
        "share", F.col("n_vessels") / F.max("n_vessels").over(Window.partitionBy("day"))
    )


def build_arrivals_board(history: DataFrame, max_age_hours: float = 24) -> DataFrame:
    """Summarize inbound ships and their ETAs per destination, as of the latest event time in the data."""
    latest = materialize(
        get_max_row_per_key(
            filter_timed_rows(history),
            ["imo"],
            ["event_time", "navigational_status", "destination", "eta"],
        )
    )
    inbound = (
        latest.withColumns(
            {
                "now": latest.agg(F.max("event_time")).scalar(),
                "eta": parse_iso_timestamp("eta"),
            }
        )
        .filter(
            is_under_way()
            & (F.col("destination") != "")
            & (hours_between("event_time", "now") <= max_age_hours)
        )
        .withColumn("due_in", hours_between("now", "eta"))
    )
    due_in = F.col("due_in")
    return inbound.groupBy("destination").agg(
        F.count("*").alias("n_vessels"),
        F.count_if(due_in.isNull()).alias("n_no_eta"),
        F.count_if(due_in < 0).alias("n_overdue"),
        F.count_if(due_in.between(0, 24)).alias("n_due_24h"),
        F.min(F.when(due_in >= 0, F.col("eta"))).alias("next_eta"),
    )


def _filter_by_imo(history: DataFrame, imo: int | None) -> DataFrame:
    return history.filter(
        F.col("imo").isNotNull() if imo is None else F.col("imo") == imo
    )


def _searchable_name() -> Column:
    return unicode_lower(F.coalesce("vessel_name", F.lit("")))
