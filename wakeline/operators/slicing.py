"""Skew-aware window functions that stay parallel when one key holds a large share of the rows.

``Window.partitionBy("imo")`` sends all of a ship's rows to one task. A :class:`SlicePlan` first counts the rows per
key. Keys that fit in a task are not split. Skewed keys are range-partitioned at sampled boundaries into slices that
run in parallel; window state that crosses slice boundaries is computed from one summary row per slice and joined
back. The boundaries only affect how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.session import (
    MAX_SLICE_ROWS,
    MIN_SLICE_ROWS,
    materialize,
    get_shuffle_partitions,
)

SLICE_COL = "_slice"

# The target slice size is the average shuffle partition size divided by this factor.
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32
# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class KeySkewStats:
    """A table's target slice size and the row counts of the skewed keys that exceed it."""

    slice_rows: int
    heavy: dict[int, int]

    @classmethod
    def count(cls, df: DataFrame, key_hash: Column) -> KeySkewStats:
        """Count rows per key in one scan. Each skewed key exceeds the slice size, so there are few to collect."""
        spark = df.sparkSession
        min_rows = MIN_SLICE_ROWS.get(spark)
        max_rows = MAX_SLICE_ROWS.get(spark)
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        key_counts = df.groupBy(key_hash.alias("_key")).count()
        count = F.col("count")
        # At most max_slices keys can each exceed 1 / max_slices of all rows. The union branches share one shuffle.
        top_keys = (
            key_counts.filter(count > min_rows).orderBy(count.desc()).limit(max_slices)
        )
        total = key_counts.agg(
            F.lit(None).cast("long"), F.coalesce(F.sum(count), F.lit(0))
        )
        counts_by_key = dict(
            top_keys.union(key_counts.filter(count > max_rows)).union(total).collect()
        )
        slice_rows = min(max_rows, max(min_rows, counts_by_key.pop(None) // max_slices))
        return cls(
            slice_rows,
            {
                key: counts_by_key[key]
                for key in sorted(counts_by_key)
                if counts_by_key[key] > slice_rows
            },
        )


@dataclass(frozen=True)
class SlicePlan:
    """A plan for range-partitioning each key's rows by the order columns, ascending with nulls first.

    A plan applies to any table with its key and order columns, so it can be reused for derived tables. The ``ties``
    parameter of its methods lists tiebreaker columns for rows with equal ``order`` values.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Hashes of the skewed keys, and one row per skewed key with its sorted slice boundaries.
    heavy: tuple[int, ...] = ()
    cuts: DataFrame | None = None
    most_cuts: int = 0
    # Whether more rows than fit in a slice share the same key and order values, so no boundary can split them.
    piled: bool = False
    # Target number of rows per task when keys are split.
    slice_rows: int = 0

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicePlan:
        """Count rows per key and choose slice boundaries for the skewed keys. Triggers Spark jobs."""
        base_plan = cls(tuple(keys), tuple(order))
        skew_stats = KeySkewStats.count(df, base_plan._key_hash)
        slice_rows = skew_stats.slice_rows
        skewed_keys = tuple(skew_stats.heavy)
        if not skewed_keys:
            return base_plan

        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = df.filter(base_plan._key_hash.isin(*skewed_keys)).sample(
            stride / slice_rows, seed=0
        )
        boundaries = materialize(
            sample.select(
                base_plan._key_hash.alias("_key"), F.struct(*order).alias("_cut")
            )
            .withColumn(
                "_rank", F.row_number().over(Window.partitionBy("_key").orderBy("_cut"))
            )
            .filter(F.col("_rank") % stride == 0)
            .groupBy("_key")
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        max_boundaries, has_duplicate_boundaries = boundaries.agg(
            F.max(F.size("_cuts")),
            F.max(F.size(F.array_distinct("_cuts")) < F.size("_cuts")),
        ).first()
        return cls(
            base_plan.keys,
            base_plan.order,
            skewed_keys,
            boundaries,
            max_boundaries or 0,
            bool(has_duplicate_boundaries),
            slice_rows,
        )

    @classmethod
    def plan_apart(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[DataFrame, SlicePlan]:
        """Like :meth:`plan`, for callers that cannot deduplicate: add a unique ID if tied rows overflow a slice."""
        slice_plan = cls.plan(df, keys, order)
        if not slice_plan.piled:
            return df, slice_plan
        df = materialize(df.withColumn("_copy", F.monotonically_increasing_id()))
        return df, cls.plan(df, keys, [*order, "_copy"])

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def group(self) -> list[str]:
        """The grouping columns that identify a slice after :meth:`assign`."""
        return [*self.keys, SLICE_COL] if self.is_cut else list(self.keys)

    @property
    def is_heavy(self) -> Column:
        """Whether a row belongs to a skewed key."""
        return self._key_hash.isin(*self.heavy) if self.is_cut else F.lit(False)

    def within_slices(self) -> SlicePlan:
        """Return a plan that treats each slice as an independent key, with no state carried between slices."""
        return SlicePlan(tuple(self.group), self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before it, found by binary search."""
        if not self.is_cut or SLICE_COL in df.columns:
            return df
        df = self._with_cuts(df).withColumn(SLICE_COL, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(SLICE_COL) + (1 << bit)
            reaches_boundary = F.get("_cuts", candidate - 1) <= F.struct(*self.order)
            df = df.withColumn(
                SLICE_COL,
                F.when(reaches_boundary, candidate).otherwise(F.col(SLICE_COL)),
            )
        return df.drop("_cuts")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by slice so that per-slice aggregations and windows share one shuffle.

        If tied rows overflow a slice, skip the repartition so the following aggregation can reduce them map-side.
        """
        df = self.assign(df)
        return df if self.piled else df.repartition(*self.group)

    def with_previous(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        ties: Sequence[str] = (),
        made_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``value`` from the key's previous row. The value must be non-null, which a struct always is.

        If values increase in sort order, ``made_from`` can supply a cheaper table with the same maximum per slice.
        """
        local = F.lag(value).over(self._window(ties))
        summary = (
            self._closing(value, ties, False) if made_from is None else F.max(value)
        )
        return self._carried(
            df, name, local, summary, _last_non_null, summarized=made_from
        )

    def with_next(
        self, df: DataFrame, name: str, value: Column, ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``value`` from the key's next row. The value must be non-null, which a struct always is."""
        local = F.lead(value).over(self._window(ties))
        return self._carried(
            df,
            name,
            local,
            self._closing(value, ties, True),
            _last_non_null,
            descending=True,
        )

    def with_last_known(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        ties: Sequence[str] = (),
        descending: bool = False,
    ) -> DataFrame:
        """Add the last non-null ``value`` up to and including the current row."""
        local = F.last(value, ignorenulls=True).over(self._running(ties, descending))
        return self._carried(
            df,
            name,
            local,
            self._closing(value, ties, descending),
            _last_non_null,
            descending,
        )

    def with_running_sum(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        ties: Sequence[str] = (),
        descending: bool = False,
    ) -> DataFrame:
        """Add the running sum of ``value`` up to and including the current row."""
        local = F.sum(value).over(self._running(ties, descending))
        return self._carried(
            df, name, local, F.sum(value), F.sum, descending, _null_safe_add
        )

    def with_row_number(
        self,
        df: DataFrame,
        name: str,
        ties: Sequence[str] = (),
        descending: bool = False,
    ) -> DataFrame:
        """Add a 1-based bigint row number within each key."""
        local = F.row_number().over(self._window(ties, descending)).cast("long")
        return self._carried(
            df, name, local, F.count("*"), F.sum, descending, _null_safe_add
        )

    def as_of(
        self,
        left: DataFrame,
        right: DataFrame,
        name: str,
        forward: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """As-of join: add column ``name`` from the key's last right row at or before each left row, or null if none.

        ``forward`` matches the first right row at or after it instead, and ``strict`` excludes exact matches. Tied
        right rows are ordered by value, greatest last. Implemented as a union and one window pass rather than a join.
        """
        right = right.select(*self.keys, *self.order, name)
        if self.piled:
            right = right.groupBy(*self.keys, *self.order).agg(
                (F.min if forward else F.max)(name).alias(name)
            )
        left_marker = 1 if forward == strict else -1
        combined = left.drop(SLICE_COL).withColumn("_side", F.lit(left_marker))
        combined = combined.unionByName(
            right.withColumn("_side", F.lit(0)), allowMissingColumns=True
        )
        local = F.last(name, ignorenulls=True).over(
            self._running(["_side", name], forward)
        )
        summary = self._closing(F.col(name), [name], forward)
        filled = self._carried(
            combined, name, local, summary, _last_non_null, forward, summarized=right
        )
        return filled.filter(F.col("_side") == left_marker).drop("_side")

    @property
    def _key_hash(self) -> Column:
        return F.xxhash64(*self.keys)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", self._key_hash)
            .join(F.broadcast(self.cuts), "_key", "left")
            .drop("_key")
        )

    def _window(self, ties: Sequence[str], descending: bool = False) -> WindowSpec:
        direction = F.desc if descending else F.asc
        return Window.partitionBy(*self.group).orderBy(
            *map(direction, (*self.order, *ties))
        )

    def _running(self, ties: Sequence[str], descending: bool) -> WindowSpec:
        return self._window(ties, descending).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _closing(self, value: Column, ties: Sequence[str], descending: bool) -> Column:
        """Return an aggregate expression for a slice's last non-null value."""
        agg_func = F.min_by if descending else F.max_by
        return agg_func(value, F.when(value.isNotNull(), F.struct(*self.order, *ties)))

    def _carried(
        self,
        df: DataFrame,
        name: str,
        local: Column,
        summary: Column,
        accumulate: Callable[[str], Column],
        descending: bool = False,
        combine: Callable[[Column, Column], Column] = F.coalesce,
        summarized: DataFrame | None = None,
    ) -> DataFrame:
        """Combine each slice's local window result with the accumulated summaries of all preceding slices."""
        if not self.is_cut:
            return df.withColumn(name, local)
        summarized = df if summarized is None else summarized
        summaries = (
            self.assign(summarized.filter(self.is_heavy))
            .groupBy(*self.group)
            .agg(summary.alias("_summary"))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE_COL) if descending else F.asc(SLICE_COL)
        )
        # Propagate each slice's cumulative value to later slices, up to and including the next one with a summary.
        step, end_slice = (
            (-1, F.lit(-1))
            if descending
            else (1, F.coalesce(F.array_size("_cuts"), F.lit(0)) + 1)
        )
        target_slices = F.sequence(
            F.col(SLICE_COL) + step,
            F.coalesce(F.lead(SLICE_COL).over(slice_window), end_slice),
        )
        cumulative = self._with_cuts(summaries).withColumns(
            {"_carry": accumulate("_summary").over(slice_window), "_to": target_slices}
        )
        # Safe to broadcast: one row per slice is comparable in size to Spark's own task list.
        carry = materialize(
            cumulative.withColumn(SLICE_COL, F.explode("_to")).select(
                F.struct(*self.group).alias("_of"), "_carry"
            )
        )
        join_condition = reduce(
            and_, (F.col(key).eqNullSafe(F.col("_of")[key]) for key in self.group)
        )
        return (
            self.assign(df)
            .withColumn(name, local)
            .join(F.broadcast(carry), join_condition, "left")
            .withColumn(name, combine(F.col(name), F.col("_carry")))
            .drop("_of", "_carry")
        )


def with_global_row_number(
    df: DataFrame, name: str, order: Sequence[Column]
) -> DataFrame:
    """Sort a table globally and add a 1-based row number without moving all rows to a single partition.

    Rows are range-partitioned, sorted and materialized. A row's number is its position in its partition plus the
    sizes of the preceding partitions. The output partitions are in sort order. Ties are broken by input position,
    so duplicate rows may span several partitions. That position is only stable across task retries when the rows
    are read directly from files; any other input must have no ties.
    """
    sort_keys = [*order, F.col("_copy")]
    sorted_df = materialize(
        df.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns, F.monotonically_increasing_id().alias("_id"))
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id)
    return sorted_df.withColumn(name, offset + F.col("_id") % (1 << _ROW_BITS)).drop(
        "_id"
    )


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def _null_safe_add(local: Column, carry: Column) -> Column:
    return F.coalesce(local + carry, local, carry)
