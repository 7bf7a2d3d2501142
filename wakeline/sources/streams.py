"""Helpers for streaming files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.session import BATCH_BYTES
from wakeline.sources.folder import HadoopDirectory


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that ingests every file once, regardless of age, in micro-batches of bounded size.

    By default, Spark ignores files whose modification time is more than a week older than that of the latest file.
    """
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES.get(spark)).option(
        "maxFileAge", "3650000d"
    )


def get_last_sink_batch_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the last micro-batch committed by Spark's file sink at ``path``, or -1 if there is none."""
    return HadoopDirectory(spark, path).last_number("_spark_metadata/")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    table_format: str = "parquet",
    nested: bool = False,
) -> DataFrame:
    """Stream a file or directory. ``nested`` enables recursive file lookup, which disables partition discovery."""
    if table_format == "delta":
        return (
            spark.readStream.format(table_format)
            .option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
            .load(path)
        )
    if HadoopDirectory(spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return (
        create_file_stream_reader(spark)
        .format(table_format)
        .schema(schema)
        .option("recursiveFileLookup", nested)
        .load(path)
    )
