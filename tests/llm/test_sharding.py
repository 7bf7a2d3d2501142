from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, with_task_retry, to_records, table
from wakeline.llm.sharding import (
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)


def assert_balanced_sorted_shards(rows: list[dict], n_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    counts = Counter(row["shard"] for row in rows)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row["slot"] for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a["curve"] <= b["curve"] for a, b in pairwise(rows))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{n}" for n in range(n_axes)]
    cells = list(product(range(1 << bits), repeat=n_axes))
    points = table(spark, ", ".join(f"{axis} int" for axis in axes), cells).selectExpr(
        "*", "array(*) AS cell"
    )
    path = sorted(
        (row.curve, row.cell)
        for row in with_hilbert_index(points, axes, bits, "curve").collect()
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_shards_allow_data_skipping_on_either_column_regardless_of_scale(
    spark, tmp_path
):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "format_string('k%02d', id div 64) AS y"
    )
    write_shards(assign_hilbert_shards(grid, ["x", "y"], 16), str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir) for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [
        (len(shard["x"].unique()), len(shard["y"].unique())) for shard in shards
    ] == [(16, 16)] * 16


def test_row_order_matches_reference_hilbert_curve_after_task_retries(spark, tmp_path):
    def hilbert_index(x: int, y: int, side: int = 16) -> int:
        if side == 1:
            return 0
        half = side // 2
        quadrant = {(0, 0): 0, (0, 1): 1, (1, 1): 2, (1, 0): 3}[x // half, y // half]
        x, y = x % half, y % half
        return quadrant * half * half + hilbert_index(
            *{0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y)), half
        )

    grid = spark.range(768).selectExpr(
        "id AS doc_id", "id % 16 AS x", "id div 16 % 16 AS y"
    )
    sharded = assign_hilbert_shards(
        with_task_retry(grid, tmp_path), ["x", "y"], 6, bits=4
    )
    sorted_ids = sorted(
        range(768), key=lambda n: (hilbert_index(n % 16, n // 16 % 16), n)
    )
    expected = [(n, *divmod(rank, 128)) for rank, n in enumerate(sorted_ids)]
    assert_same_rows(sharded.select("doc_id", "shard", "slot"), expected)
    assert any(tmp_path.iterdir())


def test_shards_stay_balanced_with_edge_cases_and_skew(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + [(5, "same", "hot")] * 50)
    ).selectExpr("*", "'old' AS shard")
    sharded = assign_hilbert_shards(docs, ["source", "n_chars"], 7)
    assert_balanced_sorted_shards(to_records(sharded), 7)
    assert_same_rows(sharded.drop("curve", "shard", "slot"), docs.drop("shard"))


def test_fewer_rows_than_shards(spark):
    assert_balanced_sorted_shards(
        to_records(
            assign_hilbert_shards(
                create_documents_df(spark, [(1, "a"), (2, "b")]), ["text"], 8
            )
        ),
        8,
    )
    assert assign_hilbert_shards(
        create_documents_df(spark, []), ["source"], 8
    ).isEmpty()
    with pytest.raises(ValueError):
        assign_hilbert_shards(create_documents_df(spark, []), ["source"], 0)
