"""File-based tables with atomic writes. Each table assumes a single writer."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.streams import stream_files

# The partition column that holds the batch ID.
BATCH_COLUMN = "batch"
NUM_SHIP_BUCKETS = 32

# Marker file for a versioned table, where each commit replaces all data and only the latest is read.
_VERSIONED_MARKER = "_versioned"
# Batches are staged here. Readers ignore names that start with an underscore.
_STAGING_DIR = "_staging"

_FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "mode": "FAILFAST",
    },
}


class VersionStore:
    """Stores full versions of an artifact, such as a table or a model. Readers get the latest committed version.

    Each write goes to its own directory, ``commit=<number>-<attempt>``, and is committed by creating a matching empty
    marker file in ``_commits``. Nothing is ever overwritten, so a failed write does not affect readers.
    """

    # The number of its own versions that a long-running writer retains for in-flight readers.
    KEPT = 12

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self._written: list[str] = []

    def commits(self) -> dict[int, str]:
        """Return the IDs of completed commits, keyed by version number."""
        commit_ids = (
            path.rpartition("/")[2] for path in self.folder.find("_commits/[0-9]*")
        )
        return {int(commit_id.partition("-")[0]): commit_id for commit_id in commit_ids}

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def current(self) -> str | None:
        """Return the latest version's directory, which any tool can read, or None before the first commit."""
        commits = self.commits()
        return f"{self.folder.path}/commit={commits[max(commits)]}" if commits else None

    def add(self, write_fn: Callable[[str], None]) -> None:
        """Write a new version with ``write_fn`` and commit it. Retention applies only to this instance's versions."""
        commit_id = f"{self.next_number():010d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.folder.path}/commit={commit_id}")
        if not self.folder.has(_VERSIONED_MARKER):
            self.folder.touch(_VERSIONED_MARKER)
        self.folder.touch(f"_commits/{commit_id}")
        self._written.append(commit_id)
        if len(self._written) > self.KEPT:
            expired_id = self._written.pop(0)
            self.folder.remove(f"_commits/{expired_id}")
            self.folder.remove(f"commit={expired_id}")


class VersionedTable(VersionStore):
    """A table that is fully replaced on every write.

    JSON is meant for exports: one record per line, explicit null fields, and files in partition order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark, path)
        self.schema = _to_struct_type(schema)
        self._format = file_format

    def read(self) -> DataFrame:
        version_dir = self.current()
        if version_dir is None:
            return _create_empty_df(self.spark, self.schema)
        return _load_with_partition_columns(
            self.spark, version_dir, self.schema, self._format
        ).select(*self.schema.names)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self.add(
            _create_writer(_conform(rows, self.schema), self._format)
            .partitionBy(*partition_by)
            .save
        )


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Commit ``rows`` as the current version of the table at ``path`` and read it back."""
    table = VersionedTable(
        rows.sparkSession, path, rows.schema.toNullable(), file_format
    )
    table.replace(rows, partition_by)
    return table.read()


class BatchTable:
    """An append-only table partitioned by batch ID. Appends are idempotent per batch ID.

    With a file format (parquet, orc, json), a batch is staged and renamed to ``batch=<number>`` once complete, so
    standard readers see each batch in full and exactly once. Object stores rename file by file; if that is
    interrupted, retrying the append fails rather than losing rows. Prefer 'delta' on object stores, since its
    connector tracks batch IDs itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        table_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = _to_struct_type(schema)
        self._format = table_format
        self._partition_by = list(partition_by)

    def has(self, number: int) -> bool:
        return self.folder.has(f"{BATCH_COLUMN}={number}")

    def last_batch(self) -> int:
        """Return the highest stored batch ID, or -1 if there is none."""
        return self.folder.last_number(f"{BATCH_COLUMN}=")

    def append(self, rows: DataFrame, number: int | None = None) -> int:
        """Append a batch and return its ID. ``number`` defaults to the next batch ID."""
        if number is None:
            number = self.last_batch() + 1
        rows = self._arranged(_conform(rows, self.schema))
        batch_dir = f"{BATCH_COLUMN}={number}"
        if self._format == "delta":
            writer = rows.withColumn(BATCH_COLUMN, F.lit(number)).write.options(
                txnAppId=BATCH_COLUMN, txnVersion=number
            )
            writer.save(
                self.folder.path,
                self._format,
                "append",
                [BATCH_COLUMN, *self._partition_by],
            )
            # Create the directory so that an empty batch also consumes its ID.
            self.folder.make(batch_dir)
        elif not self.has(number):
            staging_dir = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
            try:
                _create_writer(rows, self._format).partitionBy(
                    *self._partition_by
                ).save(f"{self.folder.path}/{staging_dir}")
                self.folder.touch(self._size_marker(staging_dir))
                self.folder.rename(staging_dir, batch_dir)
            finally:
                self.folder.remove(staging_dir)
        elif not self.folder.has(self._size_marker(batch_dir)):
            raise OSError(
                f"{self.folder.path}/{batch_dir} is incomplete. Remove it and run the job again."
            )
        return number

    def read(self, number: int | None = None) -> DataFrame:
        """Read the whole table or a single batch."""
        return self.numbered(number).drop(BATCH_COLUMN)

    def numbered(self, number: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` column. Reading one batch does not list the others' files."""
        if number is not None and self._format != "delta":
            df = _load_with_partition_columns(
                self.spark,
                f"{self.folder.path}/{BATCH_COLUMN}={number}",
                self.schema,
                self._format,
            )
        elif self.folder.has(""):
            df = _load_with_partition_columns(
                self.spark, self.folder.path, self.schema, self._format
            )
        else:
            df = _create_empty_df(self.spark, self.schema)
        if BATCH_COLUMN not in df.columns:
            df = df.withColumn(BATCH_COLUMN, F.lit(number or 0))
        return (
            df if number is None else df.filter(F.col(BATCH_COLUMN) == number)
        ).select(*self.schema.names, BATCH_COLUMN)

    def follow(self) -> DataFrame:
        """Stream the table's existing rows, then newly appended ones."""
        self.folder.make(_STAGING_DIR)
        return load_table_stream(
            self.spark, self.folder.path, self.schema, self._format
        )

    def _size_marker(self, name: str) -> str:
        size_bytes = HadoopDirectory(self.spark, f"{self.folder.path}/{name}").size()
        return f"{name}/_bytes-{size_bytes}"

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, if any, so AQE coalesces small partitions and splits skewed ones."""
        return (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )


class ShipBucketedTable(BatchTable):
    """A batch table that supports single-ship lookups without a full scan.

    Each batch is hash-partitioned by ``imo`` into ``buckets`` directories and sorted by ``imo``. A filter on one ship
    reads one directory per batch, and only the row groups and pages whose min/max range includes that ship. The
    bucket count is also a partition column, so readers need not know it and it can grow with the fleet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        table_format: str = "parquet",
        buckets: int = NUM_SHIP_BUCKETS,
    ) -> None:
        if buckets < 1:
            raise ValueError("Needs at least one bucket.")
        super().__init__(
            spark, path, schema, table_format, ["ship_buckets", "ship_bucket"]
        )
        self._buckets = buckets

    def ship(self, imo: int) -> DataFrame:
        """Return a ship's currently stored rows (empty for an unknown ship) without listing other buckets."""
        if self._format == "delta":
            df = self.read()
        elif bucket_paths := self._folders_of(imo):
            df = _load_with_partition_columns(
                self.spark, bucket_paths, self.schema, self._format
            )
        else:
            df = _create_empty_df(self.spark, self.schema)
        return df.filter(F.col("imo") == imo)

    def _folders_of(self, imo: int) -> list[str]:
        """Return the path of the ship's bucket in each batch where it exists."""
        bucket_counts = {
            int(name.rpartition("=")[2])
            for name in self.folder.find(f"{BATCH_COLUMN}=*/ship_buckets=*")
        }
        bucket_count_col = F.explode(
            F.lit(sorted(bucket_counts)).cast("array<int>")
        ).alias("ship_buckets")
        buckets_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(imo).alias("imo"), bucket_count_col
        )
        return [
            f"{self.folder.path}/{name}"
            for bucket_count, bucket in buckets_df.select(
                "ship_buckets", _ship_bucket()
            ).collect()
            for name in self.folder.find(
                f"{BATCH_COLUMN}=*/ship_buckets={bucket_count}/ship_bucket={bucket}"
            )
        ]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucketed_df = rows.withColumn("ship_buckets", F.lit(self._buckets)).withColumn(
            "ship_bucket", _ship_bucket()
        )
        return (
            super()
            ._arranged(bucketed_df)
            .sortWithinPartitions(*self._partition_by, "imo")
        )


def load_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the ``schema`` columns from ``path``, which holds plain files, a streaming sink or a table of this module."""
    if HadoopDirectory(spark, path).find(_VERSIONED_MARKER):
        return VersionedTable(spark, path, schema, table_format).read()
    return _conform(
        _load_with_partition_columns(
            spark, path, _to_struct_type(schema), table_format
        ),
        _to_struct_type(schema),
    )


def load_table_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    table_format: str = "parquet",
) -> DataFrame:
    """Stream an append-only table's existing rows, then newly appended ones."""
    table_dir = HadoopDirectory(spark, path)
    if table_dir.find(_VERSIONED_MARKER):
        raise ValueError(
            f"{path} is replaced whole, and cannot be followed as a stream."
        )
    df = stream_files(
        spark, path, schema, table_format, nested=bool(table_dir.find(_STAGING_DIR))
    )
    return _conform(df, _to_struct_type(schema))


def _ship_bucket() -> Column:
    return F.pmod(F.hash(F.col("imo").cast("bigint")), F.col("ship_buckets"))


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _conform(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def _create_writer(rows: DataFrame, table_format: str) -> DataFrameWriter:
    return rows.write.format(table_format).options(
        **_FORMAT_OPTIONS.get(table_format, {})
    )


def _load_with_partition_columns(
    spark: SparkSession, path: str | list[str], schema: StructType, table_format: str
) -> DataFrame:
    """Load the schema columns plus any discovered partition columns."""
    reader = spark.read.format(table_format).options(
        **_FORMAT_OPTIONS.get(table_format, {})
    )
    df = (reader if table_format == "delta" else reader.schema(schema)).load(path)
    # This predicate is always true, but lets Spark infer partition pruning from any later filter on a single ship.
    return (
        df.filter(F.col("ship_bucket") == _ship_bucket())
        if "ship_buckets" in df.columns
        else df
    )
