"""Table maintenance: backfilling late reports, upserting current positions and deduplicating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.functions.geo import is_valid_position
from wakeline.functions.instants import parse_iso_timestamp, utc_date
from wakeline.operators.enrichment import Enricher
from wakeline.operators.reports import REPORT_COLUMNS, flatten_archive
from wakeline.operators.timeline import get_max_row_per_key, filter_timed_rows
from wakeline.session import materialize
from wakeline.sources.stores import BatchTable, VersionedTable

_POSITION_COLUMNS = ["event_time", "latitude", "longitude", "vessel_name"]
_KEY_COLUMNS = ["imo", "event_time"]


class CurrentPositions:
    """A table of each ship's latest position. Each row records the versions that inserted and last updated it."""

    SCHEMA = (
        "imo bigint, event_time timestamp, vessel_name string, latitude double, longitude double, "
        "inserted_by int, set_by int"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def merge(self, updates: DataFrame) -> None:
        """Atomically upsert positions: insert new ships and update those with a strictly newer position."""
        version = F.lit(self.table.next_number())
        latest = get_max_row_per_key(
            filter_timed_rows(updates.filter(is_valid_position())),
            ["imo"],
            _POSITION_COLUMNS,
        )
        source = latest.select(
            "imo",
            F.struct(*_POSITION_COLUMNS, version.alias("set_by")).alias("offered"),
        )
        target = self.table.read().select(
            "imo", "inserted_by", F.struct(*_POSITION_COLUMNS, "set_by").alias("stored")
        )
        should_upsert = F.col("stored").isNull() | (
            F.col("offered.event_time") > F.col("stored.event_time")
        )
        merged = target.join(source, "imo", "full").select(
            "imo",
            F.coalesce("inserted_by", version).alias("inserted_by"),
            F.when(should_upsert, F.col("offered"))
            .otherwise(F.col("stored"))
            .alias("row"),
        )
        self.table.replace(merged.select("imo", "inserted_by", "row.*"))

    def read(self) -> DataFrame:
        """Read the table, adding the ``action`` that the last merge applied to each ship."""
        version = self.table.next_number() - 1
        action = (
            F.when(F.col("inserted_by") == version, "inserted")
            .when(F.col("set_by") == version, "updated")
            .otherwise("kept")
        )
        return (
            self.table.read().withColumn("action", action).drop("inserted_by", "set_by")
        )


class SilverArchive:
    """A date-partitioned silver table that can be backfilled from archived reports without creating duplicates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.HISTORY_SCHEMA}, event_time timestamp, event_date date"
        self.table = BatchTable(
            spark, f"{path}/silver", schema, partition_by=["event_date"]
        )
        self.rejected = BatchTable(
            spark, f"{path}/rejected", schemas.ARCHIVED_REPORT_SCHEMA
        )

    def start_from(self, history: DataFrame) -> None:
        """Run the initial load. This is a no-op if it has already run."""
        self.table.append(
            _with_event_date(
                history.withColumn("event_time", parse_iso_timestamp("time_stamp"))
            ),
            number=0,
        )

    def backfill(self, archive: DataFrame, enricher: Enricher) -> DataFrame:
        """Append one row per (imo, event_time) key missing from the table, and return the new rows as stored.

        Only the date partitions that the reports cover are read, and only the missing reports are enriched.
        Reports without an IMO number or a valid timestamp go to the rejected table; reruns do not duplicate them.
        """
        invalid = archive.filter(
            F.col("imo").isNull() | parse_iso_timestamp("pos.time_stamp").isNull()
        )
        self.rejected.append(
            invalid.exceptAll(self.rejected.read()) if self.rejected.has(0) else invalid
        )

        order_cols = ["latitude", "longitude", "status_code", "destination_from_ais"]
        other_cols = [
            name
            for name in REPORT_COLUMNS
            if name not in ("imo", "destination", *order_cols)
        ]
        incoming = materialize(
            get_max_row_per_key(
                filter_timed_rows(flatten_archive(archive)),
                _KEY_COLUMNS,
                order_cols + other_cols,
            )
        )
        # Safe to collect: there is at most one row per calendar day.
        days = [
            day
            for (day,) in _with_event_date(incoming)
            .select(F.unix_date("event_date"))
            .distinct()
            .collect()
        ]
        existing_keys = (
            self.table.read()
            .filter(F.unix_date("event_date").isin(days))
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        missing = enricher.enrich(
            incoming.join(existing_keys, _KEY_COLUMNS, "anti"), keep=["event_time"]
        )
        return self.table.read(self.table.append(_with_event_date(missing)))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Remove exact duplicates, adding each distinct row's ``event_date`` and occurrence count (``n_copies``)."""
    distinct = history.groupBy(*history.columns).agg(F.count("*").alias("n_copies"))
    return distinct.select(
        *history.columns,
        utc_date(parse_iso_timestamp("time_stamp")).alias("event_date"),
        "n_copies",
    )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_time"))
