"""Per-ship rows ordered by event time, used to build tracks, intervals, port calls and voyages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import evaluate_once
from wakeline.functions.geo import is_valid_position, distance_km
from wakeline.functions.instants import hours_between, parse_iso_timestamp
from wakeline.operators.slicing import SlicePlan
from wakeline.session import materialize
from wakeline.sources.scratch import materialize_to_scratch

POINT_COLUMNS = ("event_time", "latitude", "longitude")

# A per-run aggregate: the function that merges partial results (min, max or sum) and its per-row input expression.
Measure = tuple[Callable[[str], Column], Column]


def filter_timed_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null IMO and a valid timestamp, and add the parsed timestamp as ``event_time``."""
    with_event_time = df.filter(F.col("imo").isNotNull()).select(
        "*", evaluate_once(parse_iso_timestamp("time_stamp")).alias("event_time")
    )
    return with_event_time.filter(F.col("event_time").isNotNull())


def get_max_row_per_key(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``columns`` with nulls lowest. Uses map-side partial aggregation."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


class Timeline:
    """A table's timestamped rows and a skew-aware slice plan for processing them per ship.

    Construction triggers a Spark job that counts rows per ship. All derived DataFrames share the plan and, if no
    ship needs splitting, a single shuffle. Input that already has an ``event_time`` column is used as is.
    """

    def __init__(self, df: DataFrame) -> None:
        if "event_time" in df.columns:
            self.rows = plan_input = df
        else:
            self.rows = filter_timed_rows(df)
            # Without evaluate_once, Spark can prune the timestamp parsing from the count.
            plan_input = df.filter(F.col("imo").isNotNull()).withColumn(
                "event_time", parse_iso_timestamp("time_stamp")
            )
        self.slicing = SlicePlan.plan(plan_input, ["imo"], ["event_time"])

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        """Return a copy of the timeline with additional columns, reusing the slice plan."""
        extended = copy(self)
        extended.rows = self.rows.withColumns(dict(columns))
        return extended

    def narrowed(self, *columns: str) -> Timeline:
        """Return a copy projected to ``imo``, ``event_time`` and ``columns``, for multi-pass processing.

        Carrying state across slices takes extra passes. If any key is split, the projected rows are therefore
        materialized once with their parsed timestamps to avoid rescanning the source.
        """
        projected = copy(self)
        projected.rows = self.rows.select("imo", "event_time", *columns)
        if self.slicing.is_cut:
            projected.rows = materialize_to_scratch(projected.rows)
        return projected

    def per_instant(self, condition: Column, *columns: str) -> DataFrame:
        """Filter by ``condition`` and deduplicate on ship and event time, keeping the maximum row by ``columns``."""
        df = self.slicing.gather(
            self.rows.filter(condition).select("imo", "event_time", *columns)
        )
        return get_max_row_per_key(
            df, [*self.slicing.group, "event_time"], list(columns)
        )

    def track(self) -> DataFrame:
        """Return each ship's track points: one valid position per event time."""
        return self.per_instant(is_valid_position(), "latitude", "longitude")

    def hops(self) -> DataFrame:
        """Return track points with the ``previous`` point, ``hop_km`` and ``hop_hours``; null for the first point."""
        valid_positions = self.rows.filter(is_valid_position())
        points = self.slicing.with_previous(
            self.track(),
            "previous",
            F.struct(*POINT_COLUMNS),
            made_from=valid_positions,
        )
        return points.withColumns(
            {
                "hop_km": distance_km("previous", F.struct(*POINT_COLUMNS)),
                "hop_hours": hours_between("previous.event_time", "event_time"),
            }
        )

    def runs(
        self,
        points: DataFrame,
        label: str,
        max_gap_hours: float | None,
        **measures: Measure,
    ) -> DataFrame:
        """Aggregate consecutive points with the same ``label``, at most ``max_gap_hours`` apart, into one row per run.

        ``points`` must have one row per ship, event time and label. Each run has a 1-based ``run_no``, its start as
        ``event_time``, ``last_time``, ``n_points`` and the given measures. Each slice is aggregated independently
        first, so only partial runs are merged across slice boundaries.
        """
        event_time = F.col("event_time")
        measures = {
            "last_time": (F.max, event_time),
            "n_points": (F.sum, F.lit(1)),
            **measures,
        }
        merge_funcs = {name: merge for name, (merge, _) in measures.items()}
        partial_runs = points.select(
            *self.slicing.group,
            label,
            event_time,
            *(value.alias(name) for name, (_, value) in measures.items()),
        )
        runs = _merge_partial_runs(
            partial_runs,
            self.slicing.within_slices(),
            label,
            max_gap_hours,
            merge_funcs,
        )
        if self.slicing.is_cut:
            runs = _merge_partial_runs(
                materialize(runs), self.slicing, label, max_gap_hours, merge_funcs
            )
        return runs


def _merge_partial_runs(
    partial_runs: DataFrame,
    slice_plan: SlicePlan,
    label: str,
    max_gap_hours: float | None,
    merge_funcs: Mapping[str, Callable],
) -> DataFrame:
    partial_runs = slice_plan.with_previous(
        partial_runs, "_before", F.struct(label, "last_time"), ties=[label]
    )
    is_same_run = F.col("_before")[label] == F.col(label)
    if max_gap_hours is not None:
        is_same_run &= hours_between("_before.last_time", "event_time") <= max_gap_hours
    partial_runs = slice_plan.with_running_sum(
        partial_runs, "run_no", F.when(is_same_run, 0).otherwise(1), ties=[label]
    )
    return partial_runs.groupBy(*slice_plan.keys, "run_no", label).agg(
        F.min("event_time").alias("event_time"),
        *(merge(name).alias(name) for name, merge in merge_funcs.items()),
    )
