"""Tests for the storage layer: on-disk output, failure recovery and idempotent reruns."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, configured, run_sql, table
from tests.test_streams import IncrementalSource
from wakeline.operators.enrichment import with_refreshed_port
from wakeline.operators.upkeep import CurrentPositions, SilverArchive
from wakeline.plans import feed, fleet, inputs, movement, upkeep, upkeep_sql
from wakeline.schemas import (
    HISTORY_SCHEMA,
    LOCATION_CODE_SCHEMA,
    SILVER_SCHEMA,
    SILVER_COLUMNS,
)
from wakeline.sources import files
from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.stores import (
    BatchTable,
    ShipBucketedTable,
    VersionedTable,
    VersionStore,
)
from wakeline.sources.tables import DataFolder


def with_injected_failure(df):
    return df.filter(F.raise_error(F.lit("made-up failure")).isNull())


def current(spark, path) -> Path:
    return Path(VersionStore(spark, str(path)).current())


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def get_scan_metric(df, name: str) -> int:
    """Execute a query and return the named metric of its scan node. The query must not contain a shuffle."""
    df = df.select("*")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(name)
        .value()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/versioned", "id bigint")
    batch_table = BatchTable(spark, f"{tmp_path}/batches", "id bigint")
    for write, store in (
        (versioned_table.replace, versioned_table),
        (batch_table.append, batch_table),
    ):
        assert store.read().count() == 0
        write(spark.range(3))
        with pytest.raises(PySparkException):
            write(with_injected_failure(spark.range(9)))
        assert_same_rows(store.read(), spark.range(3))


def test_batch_append_is_idempotent_and_reads_prune_partitions(spark, tmp_path):
    schema = "time timestamp, day date"
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    store = BatchTable(spark, str(tmp_path), schema, partition_by=["day"])
    expected = [
        (at(1), first_day),
        (at(25), second_day),
        (None, None),
        (at(26), second_day),
    ]
    for batch_id, rows in (
        (0, expected[:3]),
        (0, [(at(2), first_day)]),
        (None, []),
        (None, expected[3:]),
    ):
        store.append(table(spark, schema, rows), batch_id)
    assert_same_rows(store.read(), expected)
    assert_same_rows(store.read(2), expected[3:])
    assert store.read(1).isEmpty()
    assert (
        get_scan_metric(store.read().filter(F.col("day") == second_day), "numFiles")
        == 2
    )


def test_partially_renamed_batch_is_not_treated_as_committed(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path), "id bigint")
    store.append(spark.range(9), 0)
    next(tmp_path.glob("batch=0/part-*")).unlink()
    with pytest.raises(OSError, match="incomplete"):
        store.append(spark.range(9), 0)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_bucketed_table_is_directly_readable_after_failed_batch(
    spark, awkward, tmp_path, monkeypatch, table_format
):
    def crash(*_):
        raise OSError("made-up failure of the storage")

    def run_job(imo=None):
        return feed.store_by_ship(
            spark, source.path, output_dir, imo, table_format, buckets=4
        ).drop("block")

    def read_directly():
        return (
            spark.read.schema(HISTORY_SCHEMA)
            .load(f"{output_dir}/table", table_format)
            .select(*SILVER_COLUMNS)
        )

    source = IncrementalSource(awkward, tmp_path, "position_history")
    output_dir = f"{tmp_path}/out"
    source.land_next()
    before_failure = run_job().toArrow()
    source.land_next()
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up"
    ):
        # Simulate a killed process: the batch's files are written but never committed or cleaned up.
        patch.setattr(HadoopDirectory, "rename", crash)
        patch.setattr(HadoopDirectory, "remove", crash)
        run_job()
    assert_same_rows(read_directly(), before_failure)
    source.land_next()
    history_df = inputs.history(spark, awkward)
    imo = history_df.agg(F.max("imo")).first()[0]
    assert_same_rows(run_job(imo), history_df.filter(F.col("imo") == imo))
    assert_same_rows(read_directly(), history_df)
    assert run_job(-77).isEmpty()
    if table_format == "parquet":
        assert pq.read_table(f"{output_dir}/table").num_rows == history_df.count()


def test_ship_lookup_scans_small_fraction_of_table(spark, tmp_path):
    imo = (
        F.when(F.col("id") % 3 == 0, 1)
        .when(F.col("id") % 101 > 0, F.col("id") % 200)
        .cast("int")
    )
    df = spark.range(60_000).select(
        imo.alias("imo"), *(F.col("id").alias(name) for name in SILVER_COLUMNS[1:])
    )
    for batch_id, num_buckets in enumerate((16, 16, 32)):
        batch_df = df.filter(F.floor(F.col("speed") / 20_000) == batch_id)
        ShipBucketedTable(
            spark, str(tmp_path), SILVER_SCHEMA, buckets=num_buckets
        ).append(batch_df)
    history_df = inputs.history(
        spark, DataFolder("", {"position_history": str(tmp_path)})
    )
    assert history_df.count() == 60_000
    for ship_df in (
        ShipBucketedTable(spark, str(tmp_path), SILVER_SCHEMA).ship(7),
        history_df.filter("imo = 7"),
    ):
        assert (
            get_scan_metric(ship_df, "numFiles") == 3
            and get_scan_metric(ship_df, "numOutputRows") < 6000
        )
        assert_same_rows(
            ship_df.select("speed"),
            df.filter("imo = 7").select(F.col("speed").cast("double")),
        )


def test_ship_lookup_lists_only_matching_bucket_directories(spark, tmp_path):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    store = ShipBucketedTable(spark, f"{tmp_path}/table", "imo bigint", buckets=8)
    assert store.ship(7).isEmpty()
    for imos in (range(100), [], [8], range(100)):
        store.append(table(spark, "imo bigint", zip(imos)))
    count_before = files_discovered.getCount()
    assert_same_rows(store.ship(7), [(7,), (7,)])
    assert files_discovered.getCount() - count_before == 2


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionStore, "KEPT", 2)
    VersionStore(spark, str(tmp_path)).add(lambda path: Path(path).mkdir())
    store = VersionStore(spark, str(tmp_path))
    for _ in range(4):
        store.add(lambda path: Path(path).mkdir())
    assert (
        sorted(store.commits()) == [0, 3, 4]
        and len(list(tmp_path.glob("commit=*"))) == 3
    )


def test_upsert_latest_positions_is_idempotent(spark, awkward, tmp_path):
    upkeep.upsert_latest_positions(spark, awkward, str(tmp_path))
    positions = CurrentPositions(spark, f"{tmp_path}/current_positions")
    before_rerun = positions.table.read().toArrow()
    assert {
        row["action"]
        for row in upkeep.upsert_latest_positions(
            spark, awkward, str(tmp_path)
        ).collect()
    } == {"kept"}
    assert_same_rows(positions.table.read(), before_rerun)


def test_backfill_inserts_or_rejects_each_report_once(spark, awkward, tmp_path):
    n_added = upkeep.merge_reports_into_history(spark, awkward, str(tmp_path)).count()
    silver = SilverArchive(spark, str(tmp_path))
    n_rejected = silver.rejected.read().count()
    assert n_added > 0 and n_rejected > 0
    assert upkeep.merge_reports_into_history(spark, awkward, str(tmp_path)).count() == 0
    assert (
        silver.table.read().count() == inputs.history(spark, awkward).count() + n_added
    )
    assert silver.rejected.read().count() == n_rejected
    assert_same_rows(
        silver.table.read(0).select(*SILVER_COLUMNS), inputs.history(spark, awkward)
    )


def test_compaction_rerun_overwrites_table(spark, awkward, tmp_path):
    upkeep.compact_history(spark, awkward, str(tmp_path))
    assert_same_rows(
        upkeep.compact_history(spark, awkward, str(tmp_path)),
        run_sql(awkward, upkeep_sql.DISTINCT_HISTORY),
    )
    partitions = {path.name for path in current(spark, tmp_path / "history").iterdir()}
    assert {
        "event_date=2025-03-01",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    } <= partitions


def test_port_refresh_changes_only_current_port_and_is_idempotent(
    spark, awkward, tmp_path
):
    upkeep.refresh_current_ports(spark, awkward, str(tmp_path))
    refreshed_df = VersionedTable(spark, f"{tmp_path}/history", HISTORY_SCHEMA).read()
    assert_same_rows(
        refreshed_df.drop("current_port"),
        inputs.history(spark, awkward).drop("current_port"),
    )
    assert (
        with_refreshed_port(refreshed_df, inputs.ports(spark, awkward))
        .filter("NOT new_port <=> current_port")
        .count()
        == 0
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, awkward, tmp_path):
    quarantined_df = feed.validate_bronze(spark, awkward, str(tmp_path))
    accepted_df = spark.read.parquet(
        str(current(spark, tmp_path / "checked") / "verdict=accepted")
    )
    combined_df = accepted_df.unionByName(quarantined_df)
    assert_same_rows(combined_df.drop("reason"), inputs.bronze(spark, awkward))
    summary_df = spark.read.parquet(str(current(spark, tmp_path / "summary")))
    assert summary_df.count() == 8
    assert_same_rows(summary_df.drop("verdict"), combined_df.groupBy("reason").count())


def test_map_export_is_sorted_and_preserves_null_fields(
    spark, awkward, tmp_path, any_size
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        columns = fleet.export_map_data(spark, awkward, str(tmp_path)).columns
    all_records, latest_records = (
        read_json_records(current(spark, tmp_path / name))
        for name in ("history", "latest")
    )
    assert [record["sort_no"] for record in all_records] == list(
        range(1, inputs.history(spark, awkward).count() + 1)
    )
    assert latest_records == [record for record in all_records if record["is_latest"]]
    assert all(list(record) == columns for record in all_records)


def test_trails_are_written_as_geojson(spark, awkward, tmp_path):
    n_lines = movement.trail_lines(spark, awkward, str(tmp_path)).count()
    features = read_json_records(current(spark, tmp_path / "lines"))
    assert len(features) == n_lines > 0
    for feature in features:
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "LineString",
        )
        assert (
            len(feature["geometry"]["coordinates"]) == feature["properties"]["n_points"]
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        '""',
        '"',
        "a\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        " ",
        "#1",
        "null",
        "Name",
        "a,b",
        "'",
        "\t",
    ]
    codes_df = table(
        spark,
        LOCATION_CODE_SCHEMA,
        [("#A", str(i), name) for i, name in enumerate(names)],
    )
    files.write_location_codes(codes_df.coalesce(1), f"{tmp_path}/csv")
    assert_same_rows(files.read_location_codes(spark, f"{tmp_path}/csv"), codes_df)


def test_location_codes_imported_from_csv_match_reference_sql(spark, awkward, tmp_path):
    files.write_location_codes(inputs.location_codes(spark, awkward), f"{tmp_path}/csv")
    assert_same_rows(
        upkeep.import_location_codes(spark, f"{tmp_path}/csv", f"{tmp_path}/table"),
        run_sql(awkward, upkeep_sql.CODE_TABLE),
    )


def test_location_code_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "codes.csv").write_text(
        'Name,Remark,Location,Country\r\n" Côte, ""A""",x,002,NA\r\nB,,2E3,NA\r\n',
        encoding="utf-8-sig",
    )
    codes_df = files.read_location_codes(spark, str(tmp_path / "codes.csv")).select(
        "country", "locode", "place_name"
    )
    assert_same_rows(codes_df, [("NA", "002", ' Côte, "A"'), ("NA", "2E3", "B")])
    (tmp_path / "other.csv").write_text("Country,Name\nNA,B\n")
    with pytest.raises(ValueError, match="Location"):
        files.read_location_codes(spark, str(tmp_path / "other.csv"))


def test_ports_are_imported_from_multiline_json(spark, tmp_path):
    ports = [
        {
            "CITY": "",
            "COUNTRY": "X",
            "LATITUDE": 90,
            "LONGITUDE": 0.1 + 0.2,
            "OTHER": [1],
        },
        {"LATITUDE": 91.0, "LONGITUDE": 0},
        {},
    ]
    (tmp_path / "ports.json").write_text(json.dumps(ports, indent=2))
    assert_same_rows(
        upkeep.import_ports(spark, str(tmp_path / "ports.json"), f"{tmp_path}/table"),
        [
            (90.0, 0.1 + 0.2, "", "X", " - X", True),
            (91.0, 0.0, None, None, "", False),
            (None, None, None, None, "", False),
        ],
    )
