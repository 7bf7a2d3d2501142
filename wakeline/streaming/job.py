"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.sources.folder import HadoopDirectory
from wakeline.sources.stores import BatchTable, load_table_stream, load_table
from wakeline.sources.streams import get_last_sink_batch_id

Transform = Callable[[DataFrame], DataFrame]

# A checkpoint and its table each hold an empty marker file named with this prefix and the same UUID.
_PAIR_MARKER_PREFIX = "_pair-"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Keep state on the executors' disks instead of their heaps, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so state eviction can be deferred to the next batch that has data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class CheckpointMismatch(ValueError):
    """Raised when a checkpoint and a table do not belong together or are out of sync."""


class StreamJob(ABC):
    """A job that consumes a stream and keeps a table up to date.

    The checkpoint stores the job's progress and state, and is permanently tied to one job and one table. When
    restarted with the same checkpoint, the job resumes where it stopped, without data loss or duplicates.
    """

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``source_df`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def follow(self) -> DataFrame:
        """Stream the job's existing and future output."""

    @abstractmethod
    def last_batch(self) -> int | None:
        """Return the table's last micro-batch ID: -1 if there is none, or None if the sink does not expose it."""

    @abstractmethod
    def folder(self) -> HadoopDirectory | None:
        """Return the table's directory, or None if the sink's storage is managed externally."""

    def start(
        self, source_df: DataFrame, checkpoint: str, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``every_seconds``, or, if None, processes the available data and stops."""
        checkpoint_dir = HadoopDirectory(source_df.sparkSession, checkpoint)
        self.check(checkpoint_dir)
        self._pair_with(checkpoint_dir)
        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        with _with_default_settings(source_df.sparkSession, _STATE_SETTINGS):
            return (
                self.writer(source_df)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source_df: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(source_df, checkpoint).awaitTermination()
        return self.read()

    def check(self, checkpoint: HadoopDirectory) -> None:
        """Raise if the checkpoint is behind or ahead of the table, which would cause silent data loss.

        A sink treats a batch ID it has already seen as a replay, so it would skip a new checkpoint's first batches.
        Conversely, a new table would never receive the rows that an old checkpoint has already processed. Another
        table's checkpoint is also rejected, even if its batch ID happens to match.
        """
        sink_id = self.last_batch()
        table_dir = self.folder()
        committed_id = checkpoint.last_number("commits/")
        started_id = checkpoint.last_number("offsets/")
        if sink_id is not None and not committed_id <= sink_id <= started_id:
            raise CheckpointMismatch(
                f"The checkpoint {checkpoint.path} has finished {committed_id + 1} batch(es), but its table holds "
                f"{sink_id + 1}. Use the checkpoint that the table was written with, or start both anew."
            )
        markers = (
            table_dir.find(f"{_PAIR_MARKER_PREFIX}*")
            if table_dir and sink_id >= 0
            else []
        )
        if markers and not any(map(checkpoint.has, markers)):
            raise CheckpointMismatch(
                f"{table_dir.path} was written with another checkpoint than {checkpoint.path}."
            )

    def _pair_with(self, checkpoint: HadoopDirectory) -> None:
        """Write the pair marker to the checkpoint, then the table, so a restart recovers from a failure in between."""
        if table_dir := self.folder():
            marker = next(
                iter(checkpoint.find(f"{_PAIR_MARKER_PREFIX}*")),
                f"{_PAIR_MARKER_PREFIX}{uuid.uuid4().hex}",
            )
            for directory in (checkpoint, table_dir):
                if not directory.has(marker):
                    directory.touch(marker)


class AppendJob(StreamJob):
    """Transforms a stream and appends it to a table exactly once, using Spark's built-in sink.

    The file sink records the files of each committed batch in ``_spark_metadata``; Spark reads only those.
    ``table_format`` may also be 'delta' if that connector is installed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        transform: Transform,
        table_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._format = table_format
        self._transform = transform

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self._transform(source_df)
            .writeStream.format(self._format)
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        return load_table(self._spark, self._path, self._schema, self._format)

    def follow(self) -> DataFrame:
        return load_table_stream(self._spark, self._path, self._schema, self._format)

    def last_batch(self) -> int | None:
        return (
            None
            if self._format == "delta"
            else get_last_sink_batch_id(self._spark, self._path)
        )

    def folder(self) -> HadoopDirectory | None:
        return (
            None
            if self._format == "delta"
            else HadoopDirectory(self._spark, self._path)
        )


class ForeachBatchJob(StreamJob):
    """Appends each micro-batch to a table exactly once by batch ID, for operations the file sink does not support.

    ``on_stream`` may aggregate, in which case each micro-batch holds the updated rows. ``on_batch`` receives those
    rows as a batch DataFrame, so it can also sort, rank and reload other tables.
    """

    def __init__(
        self,
        table: BatchTable,
        on_stream: Transform = unchanged,
        on_batch: Transform = unchanged,
    ) -> None:
        self.table = table
        self._on_stream = on_stream
        self._on_batch = on_batch

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self._on_stream(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.take_in)
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The job stopped between the append and the checkpoint commit. Evaluate the replay so that state advances.
            batch_df.write.format("noop").mode("append").save()
        self.table.append(self._on_batch(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self) -> DataFrame:
        return self.table.follow()

    def last_batch(self) -> int:
        return self.table.last_batch()

    def folder(self) -> HadoopDirectory:
        return self.table.folder


class JobChain:
    """A sequence of jobs, each consuming the previous job's output. Each has its own checkpoint, named after the job."""

    def __init__(self, **jobs: StreamJob) -> None:
        self.jobs = jobs
        *_, self.last = jobs.values()

    def read(self) -> DataFrame:
        return self.last.read()

    def follow(self) -> DataFrame:
        return self.last.follow()

    def start(
        self, source_df: DataFrame, checkpoint: str, every_seconds: float
    ) -> list[StreamingQuery]:
        """Run all jobs concurrently. If one fails to start, stop those already running."""
        with all_or_none() as queries:
            for query in self._started(source_df, checkpoint, every_seconds):
                queries.append(query)
        return queries

    def catch_up(self, source_df: DataFrame, checkpoint: str) -> DataFrame:
        """Run the jobs sequentially over all available data and return the last job's table."""
        for query in self._started(source_df, checkpoint, None):
            query.awaitTermination()
        return self.read()

    def _started(
        self, source_df: DataFrame, checkpoint: str, every_seconds: float | None
    ) -> Iterator[StreamingQuery]:
        for name, job in self.jobs.items():
            job.check(HadoopDirectory(source_df.sparkSession, f"{checkpoint}/{name}"))
        # A job's source exists only after its upstream job has started.
        upstream = None
        for name, job in self.jobs.items():
            yield job.start(
                upstream.follow() if upstream else source_df,
                f"{checkpoint}/{name}",
                every_seconds,
            )
            upstream = job


@contextmanager
def all_or_none() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering started queries, and stop them all if the block raises."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set.

    A query captures its configuration at startup, so the caller's session can be restored afterwards.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
