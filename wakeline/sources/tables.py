"""Readers for the tables in a data directory. Each is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.session import REPARTITION_SMALL_TABLES
from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.stores import load_table_stream, load_table

TABLE_SCHEMAS = {
    "fleet_snapshots": schemas.SNAPSHOT_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "bronze_log": schemas.BRONZE_SCHEMA,
    "position_reports": schemas.ARCHIVED_REPORT_SCHEMA,
    "position_history": schemas.HISTORY_SCHEMA,
    "location_codes": schemas.LOCATION_CODE_SCHEMA,
    "ports": schemas.PORT_SCHEMA,
    "sea_zones": schemas.SEA_ZONE_SCHEMA,
}

# In this range of bytes per core, a table benefits from parallelism but is usually read by a single task.
_REPARTITION_BYTES_RANGE = range(64 << 10, 8 << 20)


@dataclass(frozen=True)
class DataFolder:
    """A data directory with per-table location overrides. Every job accepts one in place of a directory path.

    ``locations`` maps table names to paths, for example ``position_history`` to the pipeline's silver table or to a
    compacted, refreshed or backfilled one. ``table_format`` applies only to the overridden tables.
    """

    path: str
    locations: Mapping[str, str] = field(default_factory=dict)
    table_format: str = "parquet"


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str | DataFolder,
    table_name: str,
    costly: bool = False,
) -> DataFrame:
    """Read a table. Set ``costly`` to repartition a small one for heavy per-row work, such as parsing or port search."""
    path, table_format = _resolve_table_location(data_dir, table_name)
    df = load_table(spark, path, TABLE_SCHEMAS[table_name], table_format)
    return _repartition_if_small(df, path) if costly else df


def stream_table(
    spark: SparkSession,
    data_dir: str | DataFolder,
    table_name: str,
    costly: bool = False,
) -> DataFrame:
    """Stream a table's existing rows, then newly appended ones."""
    path, table_format = _resolve_table_location(data_dir, table_name)
    df = load_table_stream(spark, path, TABLE_SCHEMAS[table_name], table_format)
    return _repartition_if_small(df, path) if costly else df


def _resolve_table_location(
    data_dir: str | DataFolder, table_name: str
) -> tuple[str, str]:
    catalog = DataFolder(data_dir) if isinstance(data_dir, str) else data_dir
    if table_name in catalog.locations:
        return catalog.locations[table_name], catalog.table_format
    return get_table_path(catalog.path, table_name), "parquet"


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table with few row groups to use otherwise idle cores. Large tables are not shuffled."""
    if not REPARTITION_SMALL_TABLES.get(df.sparkSession):
        return df
    size_bytes = HadoopDirectory(df.sparkSession, path).size()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _REPARTITION_BYTES_RANGE.start)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes // num_tasks in _REPARTITION_BYTES_RANGE
        else df
    )
