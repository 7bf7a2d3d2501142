"""Message topics backed by a Kafka broker or by a directory of files.

Both return the columns of :data:`wakeline.schemas.MESSAGE_SCHEMA`, so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wakeline import schemas
from wakeline.sources.streams import stream_files

# Identify the source record of a published message. Propagated as columns or as Kafka headers.
ORIGIN_COLUMNS = ("snapshot_id", "entry_no")

# Maps the columns of Spark's Kafka source to those of the message schema.
_KAFKA_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "broker_time",
    "timestampType": "timestamp_type",
}


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files. Publishing is exactly-once; partition and offset are left null."""

    path: str
    name: str = "ship-positions"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far, including their origin columns."""
        return spark.read.schema(
            f"{schemas.MESSAGE_SCHEMA}, snapshot_id bigint, entry_no int"
        ).parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, schemas.MESSAGE_SCHEMA)

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        enriched_df = messages_df.withColumns(
            {
                "topic": F.lit(self.name),
                "broker_time": F.current_timestamp(),
                "timestamp_type": F.lit(0),
            }
        )
        return enriched_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the spark-sql-kafka package.

    Spark's Kafka sink is at-least-once: an interrupted batch is replayed. :meth:`read` deduplicates replays using the
    origin headers. Subscribers still receive them, so they reach bronze and silver as duplicate rows, like a ship's
    unchanged reports. ``options`` are passed through to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_messages: int = 50_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages with their origin columns, deduplicating replays."""
        return deduplicate_replays(
            spark.read.format("kafka")
            .options(**self.reader_options(streaming=False))
            .load()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(streaming=True)
        )
        return from_kafka_columns(reader.load())

    def reader_options(self, streaming: bool) -> dict[str, str]:
        """Build the Kafka source options. When streaming, each micro-batch is capped at ``batch_messages``."""
        mode_options = (
            {"maxOffsetsPerTrigger": str(self.batch_messages)}
            if streaming
            else {"includeHeaders": "true"}
        )
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **mode_options,
            **self._connection,
        }

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_columns(messages_df)
            .writeStream.format("kafka")
            .options(topic=self.name, **self._connection)
        )

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FileTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a file topic for any other path."""
    scheme, _, address = location.partition("://")
    if scheme != "kafka":
        return FileTopic(location)
    servers, _, name = address.partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {location!r}.")
    return KafkaTopic(servers, name)


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        *(
            F.col(source).alias(target)
            for source, target in _KAFKA_COLUMN_MAPPING.items()
        )
    )


def deduplicate_replays(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records and headers to messages with origin columns, keeping the first per origin and value."""

    def extract_header(name: str, data_type: str) -> Column:
        header = F.get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return header["value"].cast("string").try_cast(data_type).alias(name)

    columns = (
        F.col(source).alias(target) for source, target in _KAFKA_COLUMN_MAPPING.items()
    )
    messages_df = kafka_df.select(
        *columns, *map(extract_header, ORIGIN_COLUMNS, ("bigint", "int"))
    )
    # Messages from other producers have no origin. Key them by partition and offset so they are never deduplicated.
    fallback_key = F.when(
        F.col(ORIGIN_COLUMNS[0]).isNull(), F.struct("msg_partition", "msg_offset")
    )
    window = Window.partitionBy(*ORIGIN_COLUMNS, "msg_value", fallback_key).orderBy(
        "broker_time", "msg_partition", "msg_offset"
    )
    return (
        messages_df.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def to_kafka_columns(messages_df: DataFrame) -> DataFrame:
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ORIGIN_COLUMNS
    )
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers).alias("headers"),
    )
