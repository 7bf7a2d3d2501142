"""Test that the physical plans scale to large tables."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    configured,
    get_data_dir,
    history,
    make_position_row,
    run_sql,
)
from wakeline.functions.columns import evaluate_once
from wakeline.operators.calls import build_voyages
from wakeline.operators.fleet import build_map_export
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import SlicePlan
from wakeline.operators.timeline import Timeline
from wakeline.plans import fleet_sql, inputs
from wakeline.plans.catalog import JOBS
from wakeline.session import MAX_SLICE_ROWS

SHUFFLE_FREE_JOBS = (
    "parse_reports",
    "silver_from_bronze",
    "nearest_port",
    "port_candidates",
    "resolve_route_ends",
    "position_details",
)
SINGLE_SHUFFLE_JOBS = (
    "daily_distance",
    "position_jumps",
    "hourly_tracks",
    "status_spells",
    "vessel_trails",
    "sea_stops",
)


@pytest.fixture
def plan(spark, capsys):
    def explain_job(job_name: str) -> str:
        JOBS[job_name](spark, get_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS)
def test_enrichment_avoids_shuffles_python_udfs_and_cross_joins(plan, name):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == 0 and not re.search(
        "Python|NestedLoop|Cartesian", plan_text
    )


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_track_jobs_shuffle_once(plan, name):
    assert count_shuffles(plan(name)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "close_passes",
        "three_nearest_ports",
        "similar_vessels",
        "match_destination_names",
        "voyages",
    ],
)
def test_pairwise_jobs_use_equi_joins(plan, name):
    assert not re.search("NestedLoop|Cartesian", plan(name))


def test_close_encounters_prune_isolated_points_before_joins(spark, capsys):
    data = get_data_dir("sf0.01")
    encounters_df = JOBS["close_passes"](spark, data)
    assert encounters_df.collect()
    encounters_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < inputs.history(spark, data).count()


def test_payload_is_parsed_once(plan):
    assert plan("silver_from_bronze").count("from_json(StructField(pair") == 1


def test_scans_prune_columns_and_push_down_filters(plan):
    plan_text = plan("daily_distance")
    assert (
        "ReadSchema: struct<imo:bigint,latitude:double,longitude:double,time_stamp:string>"
        in plan_text
    )
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan_text
    assert "pos:struct<time_stamp:string>" in plan("distinct_vessels")


def test_imo_filter_is_pushed_down_to_scan(spark, capsys):
    JOBS["vessel_trails"](spark, get_data_dir("sf0.001"), imo=7).explain("formatted")
    assert "EqualTo(imo,7)" in capsys.readouterr().out


def test_shuffled_lookup_replicates_only_skewed_keys(spark, crowded, plan):
    assert "ReadSchema: struct<imo:bigint,latitude:double,longitude:double>" in plan(
        "trail_counts"
    )
    lookup = LookupTable(
        spark.range(1000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert (
        "Generate"
        not in lookup.join(spark.range(1000).toDF("key"))
        ._jdf.queryExecution()
        .toString()
    )

    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "CAST(if(id % 3 = 0, 7, id div 3) AS INT) AS key"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            lookup.join(skewed_df).withColumn("task", F.spark_partition_id()).collect()
        )
    assert len(joined_rows) == 3000 and all(
        row.value == -row.key for row in joined_rows
    )
    tasks_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in joined_rows}
    )
    assert tasks_per_key.pop(7) > 2 and set(tasks_per_key.values()) == {1}


def test_export_is_sorted_once_and_preserves_order(spark, crowded):
    export_df = build_map_export(inputs.history(spark, get_data_dir("sf0.001")))
    assert "Exchange" not in export_df._jdf.queryExecution().executedPlan().toString()
    assert [row.sort_no for row in export_df.collect()] == list(
        range(1, export_df.count() + 1)
    )


def test_export_is_deterministic_when_parallelism_changes_between_jobs(
    spark, tmp_path, monkeypatch, any_size
):
    data = get_data_dir("sf0.01")
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    inputs.history(spark, data).repartition(16).write.parquet(
        f"{tmp_path}/position_history.parquet"
    )
    history_df = inputs.history(spark, str(tmp_path))
    parallelism_values = cycle([8, 4, 16, 3])
    original_checkpoint = type(history_df).checkpoint

    def checkpoint_with_new_parallelism(df):
        spark.conf.set(parallelism_key, next(parallelism_values))
        return original_checkpoint(df)

    monkeypatch.setattr(type(history_df), "checkpoint", checkpoint_with_new_parallelism)
    with configured(spark, {parallelism_key: 5}):
        assert_same_rows(
            build_map_export(history_df), run_sql(data, fleet_sql.MAP_EXPORT)
        )


def test_export_scans_history_only_to_sample_and_range_partition(spark, any_size):
    history_df = inputs.history(spark, get_data_dir("sf0.001"))
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def count_rows(imo: pa.Array) -> pa.Array:
        rows_scanned.add(len(imo))
        return imo

    assert (
        len(
            build_map_export(
                history_df.withColumn("imo", evaluate_once(count_rows("imo")))
            ).collect()
        )
        == history_df.count()
    )
    assert rows_scanned.value == 2 * history_df.count()


def test_export_flags_one_latest_row_per_ship_and_groups_null_imos(spark, any_size):
    rows = [
        make_position_row(1, 3, 0.0, 0.0),
        make_position_row(None, 2, None, None),
        make_position_row(1, 1, 0.0, 0.0),
        {"imo": 2},
        {},
    ]
    exported = build_map_export(history(spark, rows * 2)).collect()
    assert [row.sort_no for row in exported] == list(range(1, 11))
    assert [row.imo for row in exported] == [1, 1, None, None, 1, 1, 2, 2, None, None]
    assert [row.sort_no for row in exported if row.is_latest] == [1, 3, 7]
    assert build_map_export(history(spark, [])).isEmpty()


def test_sliced_voyages_scan_history_three_times(spark, crowded):
    history_df = inputs.history(spark, get_data_dir("sf0.001"))
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def count_rows(imo: pa.Array) -> pa.Array:
        rows_scanned.add(len(imo))
        return imo

    assert (
        build_voyages(
            Timeline(history_df.withColumn("imo", evaluate_once(count_rows("imo"))))
        ).count()
        > 0
    )
    assert rows_scanned.value == 3 * history_df.count()


def test_slice_size_is_capped_with_single_shuffle_partition(spark):
    df = spark.range(100_000).selectExpr("1 AS key", "id")
    with configured(spark, {MAX_SLICE_ROWS: 1000, "spark.sql.shuffle.partitions": 1}):
        slice_plan = SlicePlan.plan(df, ["key"], ["id"])
    assert (
        slice_plan.assign(df)
        .groupBy(*slice_plan.group)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )
