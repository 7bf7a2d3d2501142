"""State expiry without dropping late data.

A watermark bounds a job's state to the last few days, however long the job runs, but Spark silently drops rows whose
state has been evicted. Each micro-batch therefore holds both the output and the input rows of the stateful operator.
Input rows with no matching output were dropped as late, and the job reconciles them against stored tables instead.
The state TTL thus affects only the cost of a batch, never its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.instants import SECONDS_PER_HOUR
from wakeline.sources.stores import BatchTable
from wakeline.streaming.job import Transform
from wakeline.streaming.views import UpsertView

STATE_TTL_HOURS = 48.0
# True for the stateful operator's output rows, and null for its input rows.
ANSWERED_COLUMN = "_answered"


@dataclass(frozen=True)
class StateTTL:
    """Retains state until ``clock``, an event-time column that is part of every key, is ``hours`` behind the latest."""

    clock: str
    hours: float = STATE_TTL_HOURS

    def __post_init__(self) -> None:
        if self.hours < 0:
            raise ValueError("A memory cannot be shorter than nothing.")

    def ask(
        self,
        rows: DataFrame,
        stateful_fn: Transform,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``stateful_fn`` with a watermark and union its output with the event times of ``rows``.

        ``stateful_fn`` must emit one row for each key it receives. Input rows also retain ``passthrough_cols``.
        """
        delay = f"{round(self.hours * SECONDS_PER_HOUR)} seconds"
        output_df = stateful_fn(rows.withWatermark(self.clock, delay)).withColumn(
            ANSWERED_COLUMN, F.lit(True)
        )
        # Spark uses the minimum of the two watermarks, so a future-dated row cannot evict current state.
        input_df = rows.select(
            self.clock, *passthrough_cols, F.current_timestamp().alias("_now")
        ).withWatermark("_now", delay)
        return output_df.unionByName(input_df.drop("_now"), allowMissingColumns=True)

    def span(self, rows: DataFrame) -> tuple[Column, Column] | None:
        """Return the min and max event time as literals that enable data skipping, or None if there are none."""
        event_micros = F.unix_micros(self.clock)
        bounds = rows.agg(F.min(event_micros), F.max(event_micros)).first()
        return (
            None
            if bounds[0] is None
            else tuple(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )


class ExpiringView(UpsertView):
    """An upsert view with a state TTL. Keys for an expired event time are recomputed from all rows of that time.

    ``source`` reads the view's source table, which must still contain those rows. ``aggregate`` must work on both
    streaming and batch DataFrames, and ``changed`` names its column that flags the rows to append. A key must never
    revert to an earlier value, which holds for counts and for the best row so far.
    """

    def __init__(
        self,
        changelog: BatchTable,
        keys: Sequence[str],
        aggregate: Transform,
        source: Callable[[], DataFrame],
        state_ttl: StateTTL,
        changed: str = ANSWERED_COLUMN,
    ) -> None:
        super().__init__(
            changelog, keys, lambda rows: state_ttl.ask(rows, aggregate), self._settled
        )
        self._aggregate = aggregate
        self._source = source
        self._memory = state_ttl
        self._changed = changed

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pack the output into a struct: most rows hold only an event time, and the cache uses four bytes per null.
        output_struct = F.struct(
            F.col(self._changed).alias("_changed"), *self.table.schema.names
        )
        with cached(
            batch_df.select(
                self._memory.clock,
                F.when(F.col(ANSWERED_COLUMN), output_struct).alias("answer"),
            )
        ) as packed_df:
            super().take_in(packed_df, batch_id)

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        time_col = self._memory.clock
        columns = self.table.schema.names
        updates_df = (
            batch_df.filter("answer._changed").select("answer.*").select(*columns)
        )
        expired_times_df = (
            batch_df.groupBy(time_col)
            .agg(F.count("answer").alias("n_answers"))
            .filter("n_answers = 0")
        )
        bounds = self._memory.span(expired_times_df)
        if bounds is None:
            return updates_df
        source_df, stored_df = (
            df.filter(F.col(time_col).between(*bounds))
            for df in (self._source(), self.table.read())
        )
        # Aggregate before joining to avoid skew: all rows with the same event time would go to one join task.
        recomputed_df = (
            self._aggregate(source_df)
            .join(expired_times_df, time_col, "semi")
            .select(*columns)
        )
        return updates_df.unionByName(null_safe_anti_join(recomputed_df, stored_df))


def null_safe_anti_join(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``stored_df``, comparing all columns of ``rows`` with null-safe equality."""
    prefixed_df = stored_df.select(
        *(F.col(name).alias(f"_stored_{name}") for name in rows.columns)
    )
    return rows.join(
        prefixed_df,
        [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in rows.columns],
        "anti",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block so that repeated reads do not re-execute its stateful operators."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
