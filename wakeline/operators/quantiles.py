"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.slicing import SlicePlan


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, interpolating each quantile at position p × (n − 1).

    Spark's ``percentile`` buffers a group's values in one task's memory, so it is used only for groups known to be
    small. Large groups are ranked in slices, and only the values adjacent to each quantile are kept.
    ``df`` is scanned several times; materialize it if it is expensive to compute.
    """
    values = df.select(*keys, value_column).filter(F.col(value_column).isNotNull())
    slice_plan = SlicePlan.plan(values, keys, [value_column])
    small_groups = values.filter(~slice_plan.is_heavy).groupBy(*keys)
    result = small_groups.agg(
        *(F.percentile(value_column, p).alias(name) for name, p in quantiles.items())
    )
    if slice_plan.is_cut:
        return result.unionByName(
            _compute_quantiles_by_rank(
                values.filter(slice_plan.is_heavy), slice_plan, value_column, quantiles
            )
        )
    return result


def _compute_quantiles_by_rank(
    values: DataFrame,
    slice_plan: SlicePlan,
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    counts = values.groupBy(*slice_plan.keys, value_column).agg(
        F.count("*").alias("_copies")
    )
    ranked = slice_plan.with_running_sum(counts, "_up_to", F.col("_copies"))
    ranked = slice_plan.with_running_sum(
        ranked, "_from_here", F.col("_copies"), descending=True
    )
    first_rank = F.col("_up_to") - F.col("_copies")
    last_rank = F.col("_up_to") - 1
    max_rank = first_rank + F.col("_from_here") - 1

    def interpolate_quantile(p: float) -> Column:
        position = p * max_rank
        lower = F.max(
            F.when(
                F.floor(position).between(first_rank, last_rank), F.col(value_column)
            )
        )
        upper = F.max(
            F.when(F.ceil(position).between(first_rank, last_rank), F.col(value_column))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*slice_plan.keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
