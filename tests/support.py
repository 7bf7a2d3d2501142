"""Test helpers for comparing results and building small tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.session import IntSetting
from wakeline.sources.tables import TABLE_SCHEMAS, get_table_path

START_TIME = datetime(2025, 3, 1)


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@cache
def _connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    return _connection(data_dir).sql(statement).arrow().read_all()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    return sort_rows(tuple(row.values()) for row in to_records(result))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        # Doubles may differ in their last digits, so they are rounded and only used to break ties.
        exact_key = [
            (
                value is not None,
                "" if isinstance(value, float) or value is None else value,
            )
            for value in row
        ]
        return [
            exact_key,
            [
                (math.isnan(v), 0 if math.isnan(v) else float(f"{v:.7g}"))
                for v in row
                if isinstance(v, float)
            ],
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows in any order, comparing doubles with a tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame | pa.Table):
        expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
        assert actual.column_names == expected.column_names
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    # Approximately equal rows may sort differently, so search for a match for each mismatched row.
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual_rows, expected_rows)
        if row != expected_row and not _approx_equal(row, expected_row)
    ]
    unmatched = [expected_row for _, expected_row in mismatches]
    for row, _ in mismatches:
        match_index = next(
            (
                index
                for index, expected_row in enumerate(unmatched)
                if _approx_equal(row, expected_row)
            ),
            None,
        )
        assert (
            match_index is not None
        ), f"unexpected row {row}; the next one expected is {unmatched[0]}"
        del unmatched[match_index]


def _approx_equal(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float | int):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(mine) and math.isnan(theirs)
        )
    if isinstance(mine, list | tuple) and isinstance(theirs, list | tuple):
        return len(mine) == len(theirs) and all(map(_approx_equal, mine, theirs))
    return mine == theirs


@contextmanager
def configured(
    spark: SparkSession, settings: dict[IntSetting | str, object]
) -> Iterator[None]:
    overrides = {
        getattr(setting, "key", setting): str(value)
        for setting, value in settings.items()
    }
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def with_task_retry(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Return the same rows, but fail partition 0's first attempt after emitting them. Each failure writes a marker file."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 0 and task.attemptNumber() == 0:
            (marker_dir / str(task.taskAttemptId())).touch()
            raise OSError("made-up loss of a task")

    marker_dir.mkdir(exist_ok=True)
    return df.mapInArrow(fail_first_attempt, df.schema)


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def iso_timestamp(hours: float) -> str:
    return at(hours).isoformat() + "Z"


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema. Missing dictionary keys become null; naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, schemas.HISTORY_SCHEMA, rows)


def make_position_row(
    imo: int | None,
    hours: float,
    latitude: float | None,
    longitude: float | None,
    **extra_fields,
) -> dict:
    """Build a position history row timestamped ``hours`` after :data:`START_TIME`."""
    return {
        "imo": imo,
        "time_stamp": iso_timestamp(hours),
        "latitude": latitude,
        "longitude": longitude,
        **extra_fields,
    }


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))
