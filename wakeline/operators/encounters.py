"""Pairwise ship analysis: close encounters and similarity of operating areas."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position, distance_km, plausible_speed
from wakeline.functions.instants import (
    period_index,
    seconds_between,
    add_seconds,
    utc_date,
)
from wakeline.operators.grid import CELL_KEYS, RadiusGrid
from wakeline.operators.slicing import SlicePlan
from wakeline.operators.timeline import POINT_COLUMNS, filter_timed_rows
from wakeline.session import materialize, get_shuffle_partitions

# Size of cells and time slots, as a multiple of the contact thresholds. Smaller values replicate each point more
# often; larger values produce more candidate pairs that turn out to be too far apart.
_CELL_SIZE = 4
# Grid rows and time slots per block. Large enough that few points need replicating to a second block.
_BLOCK_SIZE = 32

_SIGNATURE_LENGTH = 64
_NUM_PERMUTATIONS = 64
_PERMUTATION_DEPTH = 16


def close_passes(
    history: DataFrame, max_km: float = 0.5, max_seconds: int = 60, min_knots: float = 3
) -> DataFrame:
    """Aggregate contacts (reports close in both space and time) per pair of moving ships and day.

    Points are bucketed into spatiotemporal cells. Ships sharing a cell are paired before their points are joined,
    so reports from the same ship are never compared with each other.

    A point can be in range of several cells. It is replicated to them only after the shuffle by block, and only
    replicas that share a cell with another ship are shuffled again.
    """
    moving = history.filter(
        is_valid_position() & plausible_speed(at_least=min_knots).isNotNull()
    )
    points = filter_timed_rows(moving).select("imo", *POINT_COLUMNS).distinct()
    grid = RadiusGrid(max_km, _CELL_SIZE * max_km)
    slot_seconds = _CELL_SIZE * max_seconds
    join_keys = [*CELL_KEYS, "_slot"]
    position = (F.col("latitude"), F.col("longitude"))
    grid_row = F.col(CELL_KEYS[0])
    slots = [
        period_index(add_seconds("event_time", sign * max_seconds), slot_seconds)
        for sign in (-1, 1)
    ]

    # Cells are larger than the contact radius, so a point's range extends at most one grid row in each direction.
    block_ids = F.array_distinct(
        F.array(
            *(_block(grid_row + offset, slot) for offset in (-1, 1) for slot in slots)
        )
    )
    block_points = grid.locate(points, *position).select(
        "imo", *POINT_COLUMNS, F.explode(block_ids).alias("_block")
    )
    # Rows are exploded after this shuffle, so fix the partition count to stop AQE from coalescing small partitions.
    block_points = block_points.repartition(
        get_shuffle_partitions(history.sparkSession), "_block"
    )
    cell_points = grid.locate(block_points, *position).withColumn(
        "_slot", period_index("event_time", slot_seconds)
    )
    replicas = (
        grid.cover(cell_points.withColumn("_own", F.struct(*join_keys)), *position)
        .withColumn("_slot", F.explode(F.sequence(*slots)))
        .filter(_block(grid_row, F.col("_slot")) == F.col("_block"))
        .select(
            *join_keys,
            "_block",
            "imo",
            *POINT_COLUMNS,
            (F.struct(*join_keys) == F.col("_own")).alias("_inside"),
        )
    )
    candidates = materialize(
        _filter_contact_candidates(replicas, [*join_keys, "_block"]).drop("_block")
    )

    def build_join_side(side: str) -> tuple[DataFrame, DataFrame]:
        side_df = candidates.filter(f"_is_{side}")
        ship_keys = [*join_keys, F.col("imo").alias(f"imo_{side}")]
        return side_df.filter("_first").select(*ship_keys), side_df.select(
            *ship_keys, F.struct(*POINT_COLUMNS).alias(side)
        )

    (ships_a, points_a), (ships_b, points_b) = build_join_side("a"), build_join_side(
        "b"
    )
    ship_pairs = ships_a.join(ships_b, join_keys).filter(
        F.col("imo_a") < F.col("imo_b")
    )
    contacts = (
        ship_pairs.join(points_b, [*join_keys, "imo_b"])
        .join(points_a, [*join_keys, "imo_a"])
        .filter(F.abs(seconds_between("a.event_time", "b.event_time")) <= max_seconds)
        .withColumn("km", distance_km("a", "b"))
        .filter(F.col("km") <= max_km)
    )
    return contacts.groupBy(
        "imo_a", "imo_b", utc_date("a.event_time").alias("day")
    ).agg(
        F.count("*").alias("n_contacts"),
        F.min("a.event_time").alias("first_contact"),
        F.max("a.event_time").alias("last_contact"),
        F.min("km").alias("min_distance_km"),
    )


def find_similar_ships(
    history: DataFrame, min_similarity: float = 0.5, cells_per_degree: int = 2
) -> DataFrame:
    """Find the most similar other ship for each ship, by Jaccard similarity of the cells they visited.

    The candidate search is approximate, but the reported similarity is exact. Ships are sorted by multiple
    permutations of their MinHash signatures. More similar ships tend to share longer prefixes, so adjacent ships
    in each sort order become candidate pairs. The number of comparisons is linear rather than quadratic in the
    number of ships, even if a third of the fleet operates in the same area.
    """
    row, col = (
        F.floor(F.col(name) * cells_per_degree) for name in ("latitude", "longitude")
    )
    visits = history.filter(F.col("imo").isNotNull() & is_valid_position())
    visits = visits.select(
        "imo", (row * (360 * cells_per_degree + 1) + col).cast("int").alias("cell")
    ).distinct()
    signature = F.array(
        *(F.min(F.hash("cell", F.lit(seed))) for seed in range(_SIGNATURE_LENGTH))
    )
    # The size of each collected list is bounded by the number of cells in the global grid.
    ships = materialize(
        visits.groupBy("imo").agg(
            F.collect_list("cell").alias("cells"), signature.alias("signature")
        )
    )

    def select_cells(side: str) -> DataFrame:
        return ships.select(
            F.col("imo").alias(side), F.col("cells").alias(f"{side}_cells")
        )

    size_a = F.size("a_cells")
    size_b = F.size("b_cells")
    n_shared = F.size(F.array_intersect("a_cells", "b_cells"))
    pairs = (
        _find_candidate_pairs(ships)
        .join(select_cells("a"), "a")
        .join(select_cells("b"), "b")
    )
    similarity = n_shared / (size_a + size_b - n_shared)

    def build_match(side: str, other_side: str) -> Column:
        n_cells = F.size(f"{side}_cells").cast("long")
        return F.struct(
            F.col(side).alias("imo"),
            n_cells.alias("n_cells"),
            F.col(other_side).alias("similar_imo"),
            similarity.alias("similarity"),
        )

    return (
        pairs.select(F.inline(F.array(build_match("a", "b"), build_match("b", "a"))))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("imo", "n_cells")
        .agg(F.max(F.struct("similarity", "similar_imo")).alias("best"))
        .select("imo", "n_cells", "best.similar_imo", "best.similarity")
    )


def _block(grid_row: Column, slot: Column) -> Column:
    """Return a partition key shared by neighbouring cells. Collisions are safe, as it only affects partitioning."""
    return F.hash(F.floor(grid_row / _BLOCK_SIZE), F.floor(slot / _BLOCK_SIZE))


def _filter_contact_candidates(replicas: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Keep the point replicas that can form one side of a contact in their cell.

    ``_is_b`` is true if the point lies ``_inside`` the cell and a ship with a lower IMO number has a replica there.
    ``_is_a`` is true if a ship with a higher IMO number lies inside the cell. On each side, ``_first`` flags one
    replica per ship and cell.
    """
    imo, is_inside = F.col("imo"), F.col("_inside")
    ordered_window = Window.partitionBy(*cell_keys).orderBy(imo, is_inside.desc())
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flags = {
        "_is_a": imo < F.max(F.when(is_inside, imo)).over(unbounded_window),
        "_is_b": is_inside & (imo > F.min(imo).over(unbounded_window)),
        "_first": ~imo.eqNullSafe(F.lag(imo).over(ordered_window)),
    }
    return replicas.withColumns(flags).filter("_is_a OR _is_b").drop("_inside")


def _find_candidate_pairs(ships: DataFrame) -> DataFrame:
    """Return distinct pairs (a, b) that share their first hash value and sort adjacently under some permutation."""
    rng = random.Random(0)
    permutations = [
        [
            first,
            *rng.sample(
                [n for n in range(_SIGNATURE_LENGTH) if n != first],
                _PERMUTATION_DEPTH - 1,
            ),
        ]
        for first in range(_NUM_PERMUTATIONS)
    ]
    permutations_col = F.from_json(F.lit(str(permutations)), "array<array<int>>")
    entries = ships.select(
        "imo", "signature", F.posexplode(permutations_col).alias("ordering", "picks")
    ).select(
        "imo",
        "ordering",
        F.get("signature", F.col("picks")[0]).alias("bucket"),
        F.transform("picks", lambda index: F.get("signature", index)).alias("values"),
        # Break ties between ships with equal values differently in each permutation.
        F.hash("imo", "ordering").alias("shuffled"),
    )
    slicing = SlicePlan.plan(entries, ["ordering", "bucket"], ["values", "shuffled"])
    pairs = slicing.with_previous(entries, "before", F.col("imo"), ties=["imo"]).filter(
        F.col("before").isNotNull()
    )
    return pairs.select(
        F.least("imo", "before").alias("a"), F.greatest("imo", "before").alias("b")
    ).distinct()
