"""Incrementally maintained views that use Spark's checkpointed state and never drop late rows.

Reports can be days late and ship clocks can run ahead, so state expires only where :mod:`wakeline.streaming.expiry`
makes it safe. State is stored in RocksDB, so a micro-batch's cost depends only on the keys it touches. Each batch
appends its changes to an ordinary table that downstream jobs can stream from. This changelog has one of two formats:

- Upsert: a row supersedes earlier rows for its key; the row with the highest ``batch`` is current (:class:`UpsertView`).
- Retraction: ``change`` is 1 for an insert and -1 for a retraction (:class:`RetractionView`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName
from wakeline.sources.stores import BATCH_COLUMN, BatchTable, VersionedTable
from wakeline.streaming.job import ForeachBatchJob, JobChain, Transform, unchanged

CHANGE_COLUMN = "change"
IS_NEW_COLUMN = "is_new"


def current_batch_timestamp() -> Column:
    """Return the timestamp, in microseconds, that identifies the current micro-batch. It is stable across retries."""
    return F.unix_micros(F.current_timestamp())


def get_top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    least: bool = False,
) -> DataFrame:
    """Return the running maximum row per key (minimum if ``least``), ranked by the ``order`` columns with nulls lowest.

    ``is_new`` is true if the row arrived in the current micro-batch. Ties keep the row that arrived first.
    """
    agg_func, tiebreaker = (
        (F.min, current_batch_timestamp())
        if least
        else (F.max, -current_batch_timestamp())
    )
    top_df = (
        df.withColumn("_since", tiebreaker)
        .groupBy(*keys)
        .agg(agg_func(F.struct(*order, "_since")).alias("_best"))
    )
    return (
        top_df.select(*keys, "_best.*")
        .withColumn(IS_NEW_COLUMN, F.col("_since") == tiebreaker)
        .drop("_since")
    )


def get_new_top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    least: bool = False,
) -> DataFrame:
    """Return the rows from :func:`get_top_row_per_key` that arrived in the current micro-batch."""
    return (
        get_top_row_per_key(df, keys, order, least)
        .filter(IS_NEW_COLUMN)
        .drop(IS_NEW_COLUMN)
    )


def netted(changes: DataFrame) -> DataFrame:
    """Sum ``change`` per distinct row, dropping rows whose inserts and retractions cancel out."""
    columns = [name for name in changes.columns if name != CHANGE_COLUMN]
    return (
        changes.groupBy(*columns)
        .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        .filter(F.col(CHANGE_COLUMN) != 0)
    )


class UpsertView(ForeachBatchJob):
    """A streaming aggregation with one row per key. Each micro-batch appends only the rows that it changed."""

    def __init__(
        self,
        changes: BatchTable,
        keys: Sequence[str],
        aggregate: Transform,
        on_batch: Transform = unchanged,
    ) -> None:
        super().__init__(changes, aggregate, on_batch)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(BATCH_COLUMN))
        )
        return (
            self.table.numbered()
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", BATCH_COLUMN)
        )


class FleetView(UpsertView):
    """A view with one row per ship. Changed rows are also upserted into a table of the whole fleet.

    Ships update on nearly every poll, so the changelog quickly grows much larger than the fleet. The cost of reading
    the merged table depends only on the fleet size.
    """

    def __init__(
        self, changes: BatchTable, fleet: VersionedTable, aggregate: Transform
    ) -> None:
        super().__init__(changes, ["imo"], aggregate)
        self.fleet = fleet

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        super().take_in(batch_df, batch_id)
        updates_df = self.table.read(batch_id)
        if self.fleet.current() is None:
            self.fleet.replace(updates_df)
        elif not updates_df.isEmpty():
            stored_df = self.fleet.read()
            unchanged_df = stored_df.join(
                updates_df, stored_df["imo"].eqNullSafe(updates_df["imo"]), "anti"
            )
            self.fleet.replace(unchanged_df.unionByName(updates_df))

    def read(self) -> DataFrame:
        return self.fleet.read()


class RetractionView(JobChain):
    """A job chain whose last job appends new results, plus retractions for results that later rows invalidate."""

    def changes(self) -> DataFrame:
        """Return the full changelog of inserts and retractions."""
        return self.last.read()

    def read(self) -> DataFrame:
        """Return the current results after applying retractions."""
        return (
            netted(self.changes()).filter(F.col(CHANGE_COLUMN) > 0).drop(CHANGE_COLUMN)
        )
