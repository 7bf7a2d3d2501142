"""Test that slicing skewed keys redistributes work without changing the results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, configured, to_records, table
from wakeline.operators.lookup import LookupTable
from wakeline.operators.quantiles import exact_quantiles
from wakeline.operators.slicing import SLICE_COL, SlicePlan, with_global_row_number
from wakeline.session import BROADCAST_BYTES, MIN_SLICE_ROWS

SCHEMA = "id int, key string, time int, value int"


@pytest.fixture
def rows(spark):
    """Return skewed rows (half share one key, a quarter have a null key) with tied times and mostly null values."""
    rng = random.Random(0)
    keys = ["busy"] * 10 + [None] * 5 + list("abcde")
    times = [None, *range(150)]
    return table(
        spark,
        SCHEMA,
        [
            (
                n,
                rng.choice(keys),
                rng.choice(times),
                rng.choice([None] * 30 + [1, 2, -3]),
            )
            for n in range(600)
        ],
    )


def test_sliced_windows_match_native_windows(rows, crowded):
    slice_plan = SlicePlan.plan(rows, ["key"], ["time"])
    assert slice_plan.is_cut
    value, tiebreakers = F.col("value"), ["id"]
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(direction("time"), direction("id"))
        for direction in (F.asc, F.desc)
    )
    cases = [
        (
            slice_plan.with_previous(rows, "x", F.col("id"), tiebreakers),
            F.lag("id").over(asc_window),
        ),
        (
            slice_plan.with_next(rows, "x", F.col("id"), tiebreakers),
            F.lead("id").over(asc_window),
        ),
        (
            slice_plan.with_running_sum(rows, "x", value, tiebreakers),
            F.sum(value).over(asc_window),
        ),
        (
            slice_plan.with_last_known(rows, "x", value, tiebreakers),
            F.last(value, True).over(asc_window),
        ),
        (
            slice_plan.with_last_known(rows, "x", value, tiebreakers, descending=True),
            F.last(value, True).over(desc_window),
        ),
        (
            slice_plan.with_row_number(rows, "x", tiebreakers, descending=True),
            F.row_number().over(desc_window),
        ),
    ]
    for sliced_df, expected_col in cases:
        assert_same_rows(
            sliced_df.select("id", "x"), rows.select("id", expected_col.alias("x"))
        )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_fact(rows, crowded, forward, strict):
    rows = rows.dropna(subset="time")
    facts_df = rows.where("value IS NOT NULL").select(
        "key", "time", F.col("id").alias("fact")
    )
    joined_df = SlicePlan.plan(rows, ["key"], ["time"]).as_of(
        rows, facts_df, "fact", forward, strict
    )
    fact_records = to_records(facts_df)
    sign = -1 if forward else 1

    def find_nearest_fact(row):
        candidates = [
            (f["time"], f["fact"])
            for f in fact_records
            if f["key"] == row["key"] and sign * (row["time"] - f["time"]) >= strict
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    assert_same_rows(
        joined_df.select("id", "fact"),
        [(row["id"], find_nearest_fact(row)) for row in to_records(rows)],
    )


def test_slice_sizes_are_balanced(spark):
    # The skewed key has a third of the rows, and nearly all of those fall within a short time range.
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "if(id % 30 = 0, id * 1000, id) AS time"
    )
    with configured(spark, {MIN_SLICE_ROWS: 1000}):
        slice_plan = SlicePlan.plan(df, ["key"], ["time"])
    assert len(slice_plan.heavy) == 1 and not slice_plan.piled
    assert (
        slice_plan.assign(df)
        .groupBy(*slice_plan.group)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 90_000 / 20
    )


def test_duplicate_rows_are_distributed_across_slices(spark):
    df = spark.range(30_000).selectExpr("0 AS key", "if(id % 3 = 0, 7, id) AS time")
    with configured(spark, {MIN_SLICE_ROWS: 500}):
        assert SlicePlan.plan(df, ["key"], ["time"]).piled
        df, slice_plan = SlicePlan.plan_apart(df, ["key"], ["time"])
    numbered_df = slice_plan.with_row_number(df, "n")
    assert numbered_df.groupBy(SLICE_COL).count().agg(F.max("count")).first()[0] < 2500
    assert tuple(
        numbered_df.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    ) == (30_000, 1, 30_000)


def test_keys_with_few_rows_are_not_sliced(rows):
    assert not SlicePlan.plan(rows, ["key"], ["time"]).is_cut


def test_global_row_number_is_consecutive_across_partitions(spark, rows):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(rows.select("key"), "n", [F.desc("key")])
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    keys = sorted(
        (row["key"] for row in to_records(rows)),
        key=lambda key: key or "",
        reverse=True,
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (key, n) for n, key in enumerate(keys, 1)
    ]


def test_quantiles_are_exact(rows, any_size):
    quantiles = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    groups = (
        rows.dropna(subset="time").toPandas().fillna({"key": ""}).groupby("key")["time"]
    )
    expected = [
        (
            key or None,
            *np.quantile(times.astype(float), list(quantiles.values())).tolist(),
        )
        for key, times in groups
    ]
    assert_same_rows(exact_quantiles(rows, ["key"], "time", quantiles), expected)


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_lookup_above_broadcast_threshold_matches_native_join(spark, rows, how):
    names_df = table(
        spark,
        "key string, name string",
        [("busy", "B"), ("a", "A1"), ("a", "A2"), (None, "N"), ("z", "Z")],
    )
    with configured(spark, {BROADCAST_BYTES: 10}):
        shuffled_lookup = LookupTable(names_df, ["key"])
    assert (
        LookupTable(names_df, ["key"]).is_broadcast and not shuffled_lookup.is_broadcast
    )
    assert_same_rows(shuffled_lookup.join(rows, how), rows.join(names_df, "key", how))


def test_lookup_joins_skewed_struct_key_with_non_nullable_fields(spark, crowded):
    df = spark.range(300).selectExpr(
        "named_struct('name', if(id < 200, 'busy', 'calm')) AS key"
    )
    lookup_df = table(
        spark, "key struct<name: string>, value int", [({"name": "busy"}, 1)]
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join(df).groupBy("value").count(),
        [(1, 200), (None, 100)],
    )
