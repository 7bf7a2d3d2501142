"""Readers and writers for external files: landed feed responses and the two published lookup datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.streams import create_file_stream_reader

# Map column names to the CSV headers of the location code list and the JSON keys of the port list.
LOCATION_CODE_HEADERS = {
    "country": "Country",
    "locode": "Location",
    "place_name": "Name",
    "subdivision": "Subdivision",
    "function_codes": "Function",
    "coordinates": "Coordinates",
}
PORT_JSON_KEYS = {
    "city": "CITY",
    "province": "PROVINCE",
    "country": "COUNTRY",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
}
_REQUIRED_HEADERS = ("Country", "Location", "Name")

# RFC 4180: quotes are escaped by doubling, fields may span lines, and whitespace is significant.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_responses(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read feed responses, stored one per file, as snapshots.

    The parent directory identifies the feed, and the file's modification time is used as the poll time. When
    streaming, late-arriving files are always ingested and a backlog is split into several micro-batches.
    """
    reader = create_file_stream_reader(spark) if streaming else spark.read
    file_path = F.col("_metadata.file_path")
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(file_path).alias("snapshot_id"),
        F.xxhash64(F.regexp_extract(file_path, r"([^/]*)/[^/]*\z", 1)).alias("feed_id"),
        F.col("_metadata.file_modification_time").alias("polled_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def read_location_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read location codes from CSV, matching columns by header. All stay strings, since '002' and '2E3' are codes."""
    raw_df = spark.read.options(**_CSV_OPTIONS, enforceSchema="false").csv(path)
    missing = [header for header in _REQUIRED_HEADERS if header not in raw_df.columns]
    if missing:
        raise ValueError(f"The code list at {path} has no column {', '.join(missing)}.")
    return raw_df.select(
        *(
            (
                F.col(header)
                if header in raw_df.columns
                else F.lit(None).cast("string")
            ).alias(name)
            for name, header in LOCATION_CODE_HEADERS.items()
        )
    )


def write_location_codes(codes_df: DataFrame, path: str) -> None:
    codes_df.withColumnsRenamed(LOCATION_CODE_HEADERS).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_ports(spark: SparkSession, path: str) -> DataFrame:
    """Read ports from a multiline JSON array. Malformed JSON fails fast instead of silently dropping ports."""
    schema = "CITY string, PROVINCE string, COUNTRY string, LATITUDE double, LONGITUDE double"
    raw_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    return raw_df.select(
        *(F.col(key).alias(name) for name, key in PORT_JSON_KEYS.items())
    )
