"""Spark session setup, library settings and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are never split into slices.
MIN_SLICE_ROWS = IntSetting("spark.wakeline.minSliceRows", 25_000)
# Upper bound on the target row count per slice, regardless of table size.
MAX_SLICE_ROWS = IntSetting("spark.wakeline.maxSliceRows", 2_000_000)
# Lookup tables larger than this use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = IntSetting("spark.wakeline.broadcastBytes", 64 << 20)
# If nonzero, repartition tables too small to use all cores before expensive work. Requires computing directory sizes.
REPARTITION_SMALL_TABLES = IntSetting("spark.wakeline.spreadSmallTables", 0)
# Maximum number of bytes read from a file backlog per micro-batch.
BATCH_BYTES = IntSetting("spark.wakeline.batchBytes", 256 << 30)


def build_session(
    name: str = "wakeline", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a session for the library's jobs. Results do not depend on its time zone or ANSI mode."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Let Spark clean up unreferenced checkpoints, which streaming jobs rely on.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Loops and micro-batches rerun the same plans; the codegen cache holds only 100 entries by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of an expression takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, on storage shared by all executors.

    It is located under ``spark.checkpoint.dir``. Only a local session may leave that unset, in which case a temporary
    directory is created and deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        if checkpoint_dir is None:
            checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out: str | None, name: str) -> str:
    """Return ``out`` if provided, otherwise a unique path in the shared directory."""
    return (
        out.rstrip("/")
        if out
        else f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it can be reused and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
