"""Enrich flat reports into silver rows with a status label, destination name and current port."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import evaluate_once, descending_sort_key
from wakeline.functions.destinations import first_leg
from wakeline.functions.display import format_port_label
from wakeline.functions.instants import hours_between, parse_iso_timestamp
from wakeline.functions.status import UNDER_ENGINE, is_stationary, status_label
from wakeline.operators.destinations import PlaceNameLookup
from wakeline.operators.ports import BOX_DEGREES, BoxIndex
from wakeline.schemas import SILVER_COLUMNS


@dataclass(frozen=True)
class Rules:
    """Options for port matching and destination resolution."""

    # Half-width of the port search bounding box, in degrees of latitude and longitude.
    box_degrees: float = BOX_DEGREES
    # If true, validate positions and wrap the box at the antimeridian; otherwise treat coordinates as plain numbers.
    on_globe: bool = True
    # Which part of a route 'A > B' names the destination: first_leg or last_leg.
    leg: Callable[[str], Column] = first_leg
    # Whether only ships at anchor or moored have a current port, rather than all that are not under engine.
    stationary_only: bool = False

    def may_be_in_port(self) -> Column:
        if self.stationary_only:
            return is_stationary()
        return ~F.col("navigational_status").eqNullSafe(UNDER_ENGINE)

    def current_port(self) -> Column:
        """Return the label of ``port``, or null if there is no port or the status rules out being in one."""
        return F.when(
            F.col("port").isNotNull() & self.may_be_in_port(),
            format_port_label("port.city", "port.country"),
        )


class Enricher:
    """Enriches batch and streaming DataFrames. Both lookup tables are built once, at construction."""

    def __init__(
        self, location_codes: DataFrame, ports: DataFrame, config: Rules = Rules()
    ) -> None:
        self._names = PlaceNameLookup(location_codes)
        self._ports = BoxIndex(ports, config.box_degrees, config.on_globe)
        self._rules = config

    def enrich(self, reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one silver row per report, with the ``keep`` columns first. Stateless and needs no shuffle."""
        return self._enriched(reports, self._rules.may_be_in_port()).select(
            *keep, *SILVER_COLUMNS
        )

    def approaches(self, reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return silver rows for reports with a port in their bounding box, plus the nearest port and its distance."""
        enriched = self._enriched(reports, wanted=None).drop("country")
        return enriched.select(
            *keep,
            *SILVER_COLUMNS,
            F.inline(F.when(F.col("port").isNotNull(), F.array("port"))),
        )

    def _enriched(self, reports: DataFrame, wanted: Column | None) -> DataFrame:
        labelled = reports.withColumn(
            "navigational_status", status_label("status_code")
        )
        with_port = self._ports.nearest(
            self._names.resolve(labelled, self._rules.leg), wanted
        )
        return with_port.withColumn("current_port", self._rules.current_port())


class ReloadingEnricher:
    """Enriches each batch with the latest reference data, for long-running jobs during which it may change.

    The two callables load the reference tables. They are read on every call, but the lookups are rebuilt only on change.
    """

    def __init__(
        self,
        location_codes: Callable[[], DataFrame],
        ports: Callable[[], DataFrame],
        config: Rules = Rules(),
    ) -> None:
        self._openers = (location_codes, ports)
        self._rules = config
        self._edition: set[tuple] | None = None
        self._enricher: Enricher | None = None

    def current(self) -> Enricher:
        tables = [load_table() for load_table in self._openers]
        code_hashes, port_hashes = (
            df.select(F.lit(i).alias("list"), _row_hash().alias("hash"))
            for i, df in enumerate(tables)
        )
        checksums = set(
            code_hashes.union(port_hashes).groupBy("list").sum("hash").collect()
        )
        if checksums != self._edition:
            self._enricher, self._edition = Enricher(*tables, self._rules), checksums
        return self._enricher

    def enrich(self, reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """See :meth:`Enricher.enrich`. A streaming query is planned only once, so call this on each micro-batch."""
        if reports.isStreaming:
            raise ValueError(
                "Lists can only be reloaded between micro-batches; enrich each of those."
            )
        return self.current().enrich(reports, keep)


def closest_approach_order() -> list[Column]:
    """Return the sort keys whose maximum identifies the closest approach to a port.

    Ties are broken by greatest timestamp string, then smallest city and country, then greatest silver row.
    """
    return [
        (-F.col("distance_km")).alias("_nearness"),
        F.col("time_stamp"),
        *(descending_sort_key(name).alias(f"_{name}") for name in ("city", "country")),
        *(F.col(name) for name in SILVER_COLUMNS if name not in ("imo", "time_stamp")),
    ]


def get_closest_approaches(
    approaches: DataFrame,
    group_columns: Sequence[str] = (),
    keep: Sequence[str] = ("distance_km",),
) -> DataFrame:
    """Return the silver row closest to a port per ship and ``group_columns``, plus the ``keep`` columns."""
    closest = approaches.groupBy(*group_columns, "imo").agg(
        F.max(F.struct(*closest_approach_order(), *keep)).alias("best")
    )
    return closest.select(*group_columns, "imo", "best.*").select(
        *group_columns, *SILVER_COLUMNS, *keep
    )


def summarize_dropped_reports(
    reports: DataFrame, ports: DataFrame, box_degrees: float = BOX_DEGREES
) -> DataFrame:
    """Count each ship's kept and dropped reports when only its closest approach per batch is retained.

    Reports with no coordinates or no port in their bounding box are dropped; the rest are deduplicated to one per
    ``created_at``. The tie-break between reports with equal distance and timestamp does not affect these metrics.
    """
    with_port = BoxIndex(ports, box_degrees, on_globe=False).nearest(reports)
    has_port = F.col("port").isNotNull()
    batch_stats = (
        with_port.select(
            "*", evaluate_once(parse_iso_timestamp("time_stamp")).alias("event_time")
        )
        .groupBy("imo", "created_at")
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias(
                "n_no_position"
            ),
            F.count_if(has_port).alias("n_paired"),
            F.max("event_time").alias("newest"),
            F.max(
                F.when(
                    has_port,
                    F.struct(-F.col("port.distance_km"), "time_stamp", "event_time"),
                )
            ).alias("kept"),
        )
    )
    ship_stats = batch_stats.groupBy("imo").agg(
        F.sum("n_logged").alias("n_logged"),
        F.sum("n_no_position").alias("n_no_position"),
        F.sum(F.col("n_logged") - F.col("n_no_position") - F.col("n_paired")).alias(
            "n_no_port"
        ),
        (F.sum("n_paired") - F.count("kept")).alias("n_outranked"),
        F.count("kept").alias("n_kept"),
        F.max("newest").alias("newest_logged"),
        F.max("kept.event_time").alias("newest_kept"),
    )
    return ship_stats.withColumn(
        "hours_behind", hours_between("newest_kept", "newest_logged")
    )


def with_refreshed_port(
    history: DataFrame, ports: DataFrame, config: Rules = Rules()
) -> DataFrame:
    """Add ``new_port``, each stored row's current port recomputed against ``ports``."""
    with_port = BoxIndex(ports, config.box_degrees, config.on_globe).nearest(
        history, config.may_be_in_port()
    )
    return with_port.select(*history.columns, config.current_port().alias("new_port"))


def _row_hash() -> Column:
    """Hash each row to a decimal wide enough to sum over a table without overflow."""
    return F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")
