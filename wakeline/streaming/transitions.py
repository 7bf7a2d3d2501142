"""Detect per-ship state transitions in an out-of-order stream.

A late row can fall between any two existing rows, so all of a ship's points are kept in state. To bound the state per
key and spread high-volume ships across tasks, the work is split into two streaming aggregations:

1. Per ship and day: stores all points, detects transitions within the day, and emits the day's first and last points.
2. Per ship: stores those boundary points and detects transitions between days, regardless of the gap between them.

Both record the micro-batch in which each point arrived, so they can compute the transitions with and without the new
points and write only the difference.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import bind
from wakeline.functions.instants import SECONDS_PER_DAY, period_index
from wakeline.sources.stores import BatchTable
from wakeline.streaming.job import ForeachBatchJob
from wakeline.streaming.views import (
    CHANGE_COLUMN,
    RetractionView,
    current_batch_timestamp,
    netted,
)


class TransitionView(RetractionView, ABC):
    """Base class for views derived from points whose ``state`` differs from that of the ship's previous point.

    A ship's initial state is null. Among points with the same event time, the greatest (state, details) is kept. For
    ships that report many times per second, set the first stage's ``period_seconds`` to less than a day. This does not
    affect the results, but the period must not change for an existing checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        detail_fields: tuple[str, ...] = (),
        period_seconds: int = SECONDS_PER_DAY,
    ) -> None:
        fields = ("event_time timestamp", "state string", *detail_fields)
        transition_schema = f"imo bigint, is_end boolean, old_state string, point struct<{', '.join(fields)}>, {CHANGE_COLUMN} int"
        self._fields = [field.split()[0] for field in fields]
        self._period_seconds = period_seconds
        changelog = BatchTable(
            spark, f"{path}/changes", f"{schema}, {CHANGE_COLUMN} int"
        )
        super().__init__(
            days=ForeachBatchJob(
                BatchTable(spark, f"{path}/days", transition_schema),
                self._within_days,
                netted,
            ),
            ships=ForeachBatchJob(changelog, self._across_days, netted),
        )

    @abstractmethod
    def points(self, source_df: DataFrame) -> DataFrame:
        """Return the ship state observations: imo, event_time, state and the detail fields."""

    @abstractmethod
    def results(self, transitions_df: DataFrame) -> DataFrame:
        """Build output rows from points whose ``state`` differs from ``old_state``. Must preserve ``change``."""

    def _within_days(self, source_df: DataFrame) -> DataFrame:
        # Keep columns that repeat across a ship's reports adjacent to improve shuffle compression.
        points_df = self.points(source_df).select(
            "event_time", "imo", *self._fields[1:]
        )
        period = period_index("event_time", self._period_seconds)
        # Deduplicate reports resent by every poll so they neither grow the state nor cause their day to be recomputed.
        days_df = _collect_points_before_and_after_batch(
            points_df.dropDuplicates(), self._fields, "imo", period
        )
        first, last = (
            [F.try_element_at(name, F.lit(index)) for name in ("before", "after")]
            for index in (1, -1)
        )
        # The next day depends on the last point's state, not its time, so most batches emit no boundary points. A new
        # first point also re-emits the last, because it may replace a point that was emitted as both boundaries.
        n_boundaries = F.when(~first[0].eqNullSafe(first[1]), 2).when(
            ~last[0]["state"].eqNullSafe(last[1]["state"]), 1
        )
        boundaries = F.array(
            *(
                _step(True, F.lit(None).cast("string"), boundary[1], 1)
                for boundary in (last, first)
            )
        )
        emitted_boundaries = F.slice(boundaries, 1, n_boundaries.otherwise(0))
        return days_df.select(
            "imo",
            F.inline(F.concat(self._signed_steps(across=False), emitted_boundaries)),
        )

    def _across_days(self, days_df: DataFrame) -> DataFrame:
        ships_df = _collect_points_before_and_after_batch(
            days_df.filter("is_end").select("imo", "point.*"), self._fields, "imo"
        )
        transitions_df = ships_df.select(
            "imo", F.inline(self._signed_steps(across=True))
        ).unionByName(days_df.filter("NOT is_end"))
        return self.results(
            transitions_df.select("imo", "old_state", "point.*", CHANGE_COLUMN)
        )

    def _signed_steps(self, across: bool) -> Column:
        """Retract the previous transitions and insert the current ones, either within or ``across`` periods."""

        def find_transitions(points_column: str, sign: int) -> Column:
            def to_transition(point: Column, index: Column) -> Column:
                previous = F.get(points_column, index - 1)
                same_period = self._period(previous).eqNullSafe(self._period(point))
                is_transition = ~previous["state"].eqNullSafe(point["state"]) & (
                    same_period != across
                )
                return F.when(
                    is_transition, _step(False, previous["state"], point, sign)
                )

            return F.array_compact(F.transform(points_column, to_transition))

        return F.concat(find_transitions("before", -1), find_transitions("after", 1))

    def _period(self, point: Column) -> Column:
        return period_index(point["event_time"], self._period_seconds)


def _step(is_boundary: bool, old_state: Column, point: Column, sign: int) -> Column:
    return F.struct(
        F.lit(is_boundary).alias("is_end"),
        old_state.alias("old_state"),
        point.alias("point"),
        F.lit(sign).alias(CHANGE_COLUMN),
    )


def _collect_points_before_and_after_batch(
    points_df: DataFrame, fields: list[str], *keys: Column | str
) -> DataFrame:
    """Return each updated key's points, sorted by event time, as of ``before`` and ``after`` the micro-batch.

    Points are shuffled as flat rows and then collected. Every point has to be shuffled anyway, and the small arrays
    that map-side partial aggregation would produce take more space than the rows.
    """
    partitioned_df = points_df.repartition(*keys).withColumn(
        "arrived", current_batch_timestamp()
    )
    history_df = partitioned_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields, "arrived"))).alias("known")
    )
    versions = {
        "before": F.filter(
            "known", lambda entry: entry["arrived"] != current_batch_timestamp()
        ),
        "after": F.col("known"),
    }
    # Use a generator so Spark evaluates each array once instead of inlining it into the higher-order functions over it.
    deduplicated = F.struct(
        *(
            bind(entries, _deduplicate_by_event_time).alias(name)
            for name, entries in versions.items()
        )
    )
    return history_df.select("imo", F.inline(F.array(deduplicated)))


def _deduplicate_by_event_time(entries: Column) -> Column:
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.get(entries, index + 1)["event_time"].eqNullSafe(
            entry["event_time"]
        ),
    )
    return F.transform(deduplicated, lambda entry: entry.dropFields("arrived"))
