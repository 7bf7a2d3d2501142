"""Streaming views over vessel reports. Results are independent of batch boundaries, arrival order and restarts.

Streaming aggregations do a partial aggregation before the shuffle; other stateful operators do not. Where a high-volume
ship would skew such an operator, an upstream job pre-aggregates each micro-batch and the stateful job reads its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.columns import null_if_empty, evaluate_once, decode_utf8
from wakeline.functions.destinations import normalize_code
from wakeline.functions.geo import is_valid_position
from wakeline.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_timestamp,
    hours_between,
    parse_iso_timestamp,
    add_seconds,
    utc_date,
)
from wakeline.functions.status import (
    AT_ANCHOR,
    DISTRESS_CODES,
    MOORED,
    STATUS_LABELS,
    UNDER_WAY_CODES,
    is_port_stay,
    is_under_way,
)
from wakeline.operators.ports import RadiusIndex
from wakeline.operators.reports import parse_reports
from wakeline.operators.spells import (
    SESSION_GAP_HOURS,
    merge_sessions,
    build_partial_sessions,
)
from wakeline.operators.timeline import filter_timed_rows
from wakeline.sources.stores import BatchTable, VersionedTable
from wakeline.streaming.expiry import STATE_TTL_HOURS, ExpiringView, StateTTL, cached
from wakeline.streaming.job import AppendJob, ForeachBatchJob, JobChain
from wakeline.streaming.sessions import compute_session_changes
from wakeline.streaming.transitions import TransitionView
from wakeline.streaming.views import (
    CHANGE_COLUMN,
    IS_NEW_COLUMN,
    FleetView,
    UpsertView,
    RetractionView,
    get_top_row_per_key,
    get_new_top_rows,
)


class LatestPositions(FleetView):
    """The latest position of each ship, from bronze. Late or duplicate reports cause no updates or writes."""

    SCHEMA = (
        "imo int, event_time timestamp, latitude double, longitude double, speed double"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        changelog = BatchTable(spark, f"{path}/changes", self.SCHEMA)
        super().__init__(
            changelog, VersionedTable(spark, f"{path}/fleet", self.SCHEMA), self._newest
        )

    @staticmethod
    def _newest(bronze_df: DataFrame) -> DataFrame:
        reports_df = filter_timed_rows(
            parse_reports(bronze_df).filter(is_valid_position())
        )
        return get_new_top_rows(
            reports_df, ["imo"], ["event_time", "latitude", "longitude", "speed"]
        )


class DistinctMessages(ForeachBatchJob):
    """Deduplicates a topic's messages per UTC date, dropping the unchanged reports that every poll resends.

    State stores the day and digest of each emitted message until ``memory_hours`` after that day ends. One aggregation
    finds new digests and a second attaches their payloads, so each task shuffles only one row per message however many
    duplicates it has. Messages for a day whose state has expired are deduplicated against that day's stored rows.
    """

    SCHEMA = "broker_date date, msg_key string, msg_value string"
    KEY = ["digest", "day"]
    CONTENT = ["msg_key", "msg_value"]

    def __init__(
        self, spark: SparkSession, path: str, memory_hours: float = STATE_TTL_HOURS
    ) -> None:
        super().__init__(
            BatchTable(spark, path, f"{self.SCHEMA}, digest binary"),
            self._with_answers,
            self._unseen,
        )
        self._memory = StateTTL(
            "day", memory_hours + SECONDS_PER_DAY / SECONDS_PER_HOUR
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        content_aggs = (
            decode_utf8(F.first(name, ignorenulls=True)).alias(name)
            for name in self.CONTENT
        )
        with cached(
            batch_df.groupBy(*self.KEY).agg(
                F.bool_or(IS_NEW_COLUMN).alias(IS_NEW_COLUMN), *content_aggs
            )
        ) as messages_df:
            super().take_in(messages_df, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("digest")

    def follow(self) -> DataFrame:
        return super().follow().drop("digest")

    def _with_answers(self, messages_df: DataFrame) -> DataFrame:
        # Hash each column separately to distinguish null from empty and keep the key/value boundary unambiguous.
        column_hashes = (
            F.coalesce(F.sha2(name, 256), F.lit("null")) for name in self.CONTENT
        )
        digest = F.unhex(F.sha2(F.concat_ws(" ", *column_hashes), 256))
        hashed_df = messages_df.select(
            digest.alias("digest"),
            floor_timestamp("broker_time", SECONDS_PER_DAY).alias("day"),
            *self.CONTENT,
        )
        return self._memory.ask(
            hashed_df,
            lambda df: get_top_row_per_key(df, self.KEY, order=()),
            ["digest", *self.CONTENT],
        )

    def _unseen(self, messages_df: DataFrame) -> DataFrame:
        dated_df = messages_df.withColumn("broker_date", utc_date("day"))
        new_df = dated_df.filter(IS_NEW_COLUMN)
        expired_df = dated_df.filter(F.col(IS_NEW_COLUMN).isNull())
        expired_range = self._memory.span(expired_df)
        if expired_range is None:
            return new_df
        stored_df = self.table.read().filter(
            F.col("broker_date").between(*map(utc_date, expired_range))
        )
        return new_df.unionByName(
            expired_df.join(stored_df, ["digest", "broker_date"], "anti")
        )


class StatusCounts(JobChain):
    """Report and distinct ship counts per event-time hour and status, from bronze.

    Rows ingested more than ``max_lateness_hours`` after their event time go to :attr:`late_rows`. State covers the last
    ``memory_hours``; an expired window that receives a row is recomputed from its stored partial counts.
    """

    SCHEMA = (
        "window_start timestamp, status_code int, n_reports bigint, n_vessels bigint"
    )
    TALLY = "window_start timestamp, status_code int, imo int, n_reports bigint"
    UNKNOWN_STATUS = -1
    KEY = ["window_start", "status_code"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_lateness_hours: float = 2,
        memory_hours: float = STATE_TTL_HOURS,
    ) -> None:
        self.late_rows = BatchTable(spark, f"{path}/late", schemas.BRONZE_SCHEMA)
        partial_counts = BatchTable(spark, f"{path}/tallies", self.TALLY)
        changelog = BatchTable(spark, f"{path}/changes", self.SCHEMA)
        super().__init__(
            tallies=_ShipStatusCountJob(
                partial_counts, self.late_rows, max_lateness_hours
            ),
            counts=ExpiringView(
                changelog,
                self.KEY,
                self._counts,
                partial_counts.read,
                StateTTL("window_start", memory_hours),
            ),
        )

    def _counts(self, partial_counts_df: DataFrame) -> DataFrame:
        distinct_ships_df = partial_counts_df.select(*self.KEY, "imo").dropDuplicates()
        return (
            distinct_ships_df.unionByName(
                partial_counts_df.drop("imo"), allowMissingColumns=True
            )
            .groupBy(*self.KEY)
            .agg(
                F.sum("n_reports").alias("n_reports"), F.count("imo").alias("n_vessels")
            )
        )


class _ShipStatusCountJob(ForeachBatchJob):
    """Parses each bronze micro-batch once, routes late rows to a separate table, and counts the rest per ship."""

    def __init__(
        self, table: BatchTable, late_table: BatchTable, max_lateness_hours: float
    ) -> None:
        super().__init__(table)
        self._late_rows = late_table
        self._late_hours = max_lateness_hours

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = parse_reports(batch_df, keep=batch_df.columns).select(
            "*", evaluate_once(parse_iso_timestamp("time_stamp")).alias("event_time")
        )
        known_status = F.when(
            F.col("status_code").isin(*STATUS_LABELS), F.col("status_code")
        )
        late_row = F.when(
            hours_between("event_time", "created_at") > self._late_hours,
            F.struct(*batch_df.columns),
        )
        classified_df = reports_df.filter(F.col("event_time").isNotNull()).select(
            floor_timestamp("event_time", SECONDS_PER_HOUR).alias("window_start"),
            known_status.otherwise(StatusCounts.UNKNOWN_STATUS).alias("status_code"),
            "imo",
            late_row.alias("late"),
        )
        on_time_df = classified_df.persist().filter(F.col("late").isNull())
        try:
            self._late_rows.append(
                classified_df.filter(F.col("late").isNotNull()).select("late.*"),
                batch_id,
            )
            self.table.append(
                on_time_df.groupBy(*StatusCounts.KEY, "imo").agg(
                    F.count("*").alias("n_reports")
                ),
                batch_id,
            )
        finally:
            classified_df.unpersist()


class PortTraffic(JobChain):
    """Counts of anchored or moored ships per port, in windows of ``window_hours`` that slide by one hour.

    State is keyed by ship rather than stored as a set per window, so a busy port's state is spread across all tasks.
    """

    SCHEMA = "port string, window_start timestamp, n_vessels bigint, n_moored bigint, n_anchored bigint"
    KEY = ["port", "window_start"]

    def __init__(self, spark: SparkSession, path: str, window_hours: int = 6) -> None:
        self._window_hours = window_hours
        stays_table = BatchTable(
            spark,
            f"{path}/stays",
            "port string, hour timestamp, imo bigint, status string",
        )
        super().__init__(
            stays=ForeachBatchJob(stays_table, on_batch=self._stays),
            counts=UpsertView(
                BatchTable(spark, f"{path}/changes", self.SCHEMA),
                self.KEY,
                self._counts,
            ),
        )

    @staticmethod
    def _stays(silver_df: DataFrame) -> DataFrame:
        hour = floor_timestamp("event_time", SECONDS_PER_HOUR)
        stays_df = filter_timed_rows(silver_df.filter(is_port_stay())).select(
            "current_port", hour, "imo", "navigational_status"
        )
        return stays_df.toDF("port", "hour", "imo", "status").distinct()

    def _counts(self, stays_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(
                add_seconds("hour", -offset * SECONDS_PER_HOUR)
                for offset in range(self._window_hours)
            )
        )
        # In each window, count a ship once per status and once under a null status for the overall total.
        exploded_df = stays_df.withColumn(
            "window_start", F.explode(window_starts)
        ).select(
            *self.KEY, "imo", F.explode(F.array("status", F.lit(None))).alias("status")
        )
        status = F.col("status")
        return (
            exploded_df.dropDuplicates()
            .groupBy(*self.KEY)
            .agg(
                F.count_if(status.isNull()).alias("n_vessels"),
                F.count_if(status == MOORED).alias("n_moored"),
                F.count_if(status == AT_ANCHOR).alias("n_anchored"),
            )
        )


class PortEvents(TransitionView):
    """Arrival and departure events for each change in a ship's port, from silver. Ships are initially at sea."""

    SCHEMA = "imo bigint, event_time timestamp, event_type string, port string"

    def __init__(
        self, spark: SparkSession, path: str, period_seconds: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, path, self.SCHEMA, period_seconds=period_seconds)

    def points(self, source_df: DataFrame) -> DataFrame:
        reports_df = filter_timed_rows(
            source_df.filter(is_port_stay() | is_under_way())
        )
        return reports_df.withColumn(
            "state", F.when(is_port_stay(), F.col("current_port"))
        )

    def results(self, transitions_df: DataFrame) -> DataFrame:
        stacked_events = F.stack(
            F.lit(2), F.lit("departure"), "old_state", F.lit("arrival"), "state"
        )
        events_df = transitions_df.select(
            "imo",
            "event_time",
            stacked_events.alias("event_type", "port"),
            CHANGE_COLUMN,
        )
        return events_df.filter(F.col("port").isNotNull())


class DestinationChanges(TransitionView):
    """Changes in each ship's declared destination, from flattened reports. Case and spaces are ignored."""

    SCHEMA = "imo bigint, changed_at timestamp, old_target string, new_target string, under_way boolean"

    def __init__(
        self, spark: SparkSession, path: str, period_seconds: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, path, self.SCHEMA, ("status_code int",), period_seconds)

    def points(self, source_df: DataFrame) -> DataFrame:
        destinations_df = filter_timed_rows(source_df).select(
            "*",
            evaluate_once(null_if_empty(normalize_code("destination_from_ais"))).alias(
                "state"
            ),
        )
        return destinations_df.filter(F.col("state").isNotNull())

    def results(self, transitions_df: DataFrame) -> DataFrame:
        return transitions_df.filter(F.col("old_state").isNotNull()).select(
            "imo",
            F.col("event_time").alias("changed_at"),
            F.col("old_state").alias("old_target"),
            F.col("state").alias("new_target"),
            F.col("status_code")
            .isin(*UNDER_WAY_CODES)
            .eqNullSafe(True)
            .alias("under_way"),
            CHANGE_COLUMN,
        )


class TrackingSessions(RetractionView):
    """Sessions of continuous coverage per ship, from flattened reports. A late report can merge two sessions."""

    SCHEMA = "imo bigint, first_seen timestamp, last_seen timestamp, n_reports bigint, max_speed double"

    def __init__(
        self, spark: SparkSession, path: str, max_gap_hours: int = SESSION_GAP_HOURS
    ) -> None:
        def sessionize_batch(reports_df: DataFrame) -> DataFrame:
            return merge_sessions(
                build_partial_sessions(filter_timed_rows(reports_df), max_gap_hours),
                max_gap_hours,
            )

        def merge_across_batches(partial_sessions_df: DataFrame) -> DataFrame:
            return compute_session_changes(partial_sessions_df, max_gap_hours)

        super().__init__(
            pieces=ForeachBatchJob(
                BatchTable(spark, f"{path}/pieces", self.SCHEMA),
                on_batch=sessionize_batch,
            ),
            sessions=AppendJob(
                spark,
                f"{path}/changes",
                f"{self.SCHEMA}, {CHANGE_COLUMN} int",
                merge_across_batches,
            ),
        )


class DistressAlerts(UpsertView):
    """One alert per ship, distress code and day, from flattened reports, with the nearest port within ``radius_km``.

    Each alert is emitted once, and is updated only if a late report has an earlier event time.
    """

    SCHEMA = (
        "imo bigint, status_code int, day date, event_time timestamp, latitude double, longitude double, "
        "city string, country string, distance_km double"
    )
    KEY = ["imo", "status_code", "day"]

    def __init__(
        self, spark: SparkSession, path: str, ports: DataFrame, radius_km: float = 200
    ) -> None:
        super().__init__(
            BatchTable(spark, path, self.SCHEMA),
            self.KEY,
            self._first_calls,
            self._with_port,
        )
        self._ports = RadiusIndex(ports, radius_km)

    def _first_calls(self, reports_df: DataFrame) -> DataFrame:
        distress_df = filter_timed_rows(
            reports_df.filter(
                is_valid_position() & F.col("status_code").isin(*DISTRESS_CODES)
            )
        )
        dated_df = distress_df.withColumn("day", utc_date("event_time"))
        return get_new_top_rows(
            dated_df, self.KEY, ["event_time", "latitude", "longitude"], least=True
        )

    def _with_port(self, alerts_df: DataFrame) -> DataFrame:
        return self._ports.nearest(alerts_df).select("*", "port.*")
