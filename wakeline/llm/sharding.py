"""Shard a table along a Hilbert curve over several of its columns.

Sorting by one column enables file skipping for that column only. Neighbours on a Hilbert curve are close in every
dimension, so each contiguous segment of the curve covers a small range of each column, and a filter on any of them
can skip most files. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column, evaluate_once
from wakeline.llm.columns import PACKED_ROW_COL, packed
from wakeline.operators.slicing import with_global_row_number
from wakeline.sources.scratch import ScratchSpace

_OUTPUT_COLUMNS = ("curve", "shard", "slot")
_MAX_BITS = 10


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    n_shards: int,
    bits: int = 8,
    tie_break_col: str = "doc_id",
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), zero-based ``shard``, and gapless zero-based ``slot`` in that shard.

    Dimensions may have any orderable type. Each is quantized by rank to ``bits`` bits, so outliers and units have no
    effect; nulls sort first. Rows are sorted by Hilbert index, then by ``tie_break_col``, and split into contiguous
    shards whose row counts differ by at most one. Skewed values and duplicate rows are therefore spread across
    shards. With fewer rows than shards, some shards are empty; empty input returns no rows. Existing columns with
    the same name as an output column are replaced.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 0 < bits <= _MAX_BITS
        or bits * len(dimensions) > 62
    ):
        raise ValueError(
            f"Needs a shard, a dimension, 1 to {_MAX_BITS} bits for each and at most 62 in all."
        )
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    points = packed(
        df, tie=F.col(tie_break_col), **dict(zip(axis_cols, map(column, dimensions)))
    )
    n_rows, scratch = points.count(), ScratchSpace()
    for name in axis_cols:
        points = _quantize_column(points, name, 1 << bits, n_rows, scratch)
    indexed = with_hilbert_index(points, axis_cols, bits, "curve").select(
        PACKED_ROW_COL, "tie", "curve"
    )
    numbered = with_global_row_number(indexed, "number", [F.col("curve"), F.col("tie")])
    scratch.clear()

    row_index = F.col("number") - 1
    shard = F.call_function("div", row_index * n_shards, F.lit(max(n_rows, 1)))
    shard_start = F.call_function("div", shard * n_rows + n_shards - 1, F.lit(n_shards))
    return numbered.select(
        *(
            F.col(PACKED_ROW_COL)[name].alias(name)
            for name in df.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        "curve",
        shard.cast("int").alias("shard"),
        (row_index - shard_start).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write the output of :func:`assign_hilbert_shards` as Parquet, partitioned by shard.

    Each file holds a contiguous segment of the curve. The rows are already ordered, so no further shuffle is needed
    and multiple tasks can write to the same shard.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def with_hilbert_index(
    points: DataFrame, axis_cols: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of the integer coordinates in ``axis_cols`` and drop those columns.

    Uses Skilling's transform (2004): from the most significant bit down, the lower bits are inverted or swapped
    between axes. Interleaving the resulting bits gives the Gray code of the index.
    """
    first_axis = axis_cols[0]
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axis_cols:
            is_set = F.col(axis).bitwiseAND(1 << level) != 0
            swap_mask = F.when(is_set, 0).otherwise(
                F.col(first_axis).bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            )
            updated_first = F.col(first_axis).bitwiseXOR(
                F.when(is_set, low_mask).otherwise(swap_mask)
            )
            points = points.withColumns(
                {axis: F.col(axis).bitwiseXOR(swap_mask), first_axis: updated_first}
            )
    gray_bits = [
        F.getbit(axis, F.lit(level)).cast("long")
        for level in range(bits)
        for axis in reversed(axis_cols)
    ]
    points = points.withColumn(
        output_col,
        evaluate_once(
            sum(F.shiftleft(bit, position) for position, bit in enumerate(gray_bits))
        ),
    )
    for step in range((len(gray_bits) - 1).bit_length()):
        points = points.withColumn(
            output_col,
            F.col(output_col).bitwiseXOR(F.shiftright(output_col, 1 << step)),
        )
    return points.drop(*axis_cols)


def _quantize_column(
    points: DataFrame, axis_col: str, n_cells: int, n_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Replace a column with its cell index by binary search over the broadcast lower bounds of the non-empty cells."""
    boundaries = _compute_cell_boundaries(
        points.groupBy(F.struct(F.col(axis_col).alias("v")).alias("value")).count(),
        n_cells,
        n_rows,
    )
    boundary_array = (
        scratch.keep(boundaries)
        .agg(F.sort_array(F.collect_list(F.struct("value", "cell"))))
        .scalar()
    )
    points = points.withColumn("starts", boundary_array).withColumns(
        {"starts": evaluate_once(F.col("starts")), "place": F.lit(0)}
    )
    for bit in reversed(range(n_cells.bit_length() - 1)):
        probe_index = F.col("place") + (1 << bit)
        should_advance = F.get("starts", probe_index)["value"] <= F.struct(
            F.col(axis_col).alias("v")
        )
        points = points.withColumn(
            "place", F.when(should_advance, probe_index).otherwise(F.col("place"))
        )
    return points.withColumn(axis_col, F.get("starts", F.col("place"))["cell"]).drop(
        "starts", "place"
    )


def _compute_cell_boundaries(
    value_counts: DataFrame, n_cells: int, n_rows: int
) -> DataFrame:
    """Return each cell's lower bound as (cell, value), assigning values to cells by the midpoint rank of their rows.

    The cumulative count is computed in two levels: within blocks of values, then across blocks from one total each.
    """
    numbered = with_global_row_number(value_counts, "number", [F.col("value")])
    block_size = int(numbered.count() ** 0.5) + 1
    blocks = numbered.withColumn("run", F.floor(F.col("number") / block_size))
    block_totals = blocks.groupBy("run").agg(F.sum("count").alias("rows"))
    block_offsets = block_totals.select(
        "run",
        (F.sum("rows").over(Window.orderBy("run")) - F.col("rows")).alias("before"),
    )
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy("run").orderBy("number")
    )
    cell = F.floor(
        (cumulative_count - F.col("count") / 2) * n_cells / max(n_rows, 1)
    ).cast("int")
    value_cells = blocks.join(block_offsets, "run").select("value", cell.alias("cell"))
    return value_cells.groupBy("cell").agg(F.min("value").alias("value"))
