"""Readers that load job inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.enrichment import Enricher, ReloadingEnricher, Rules
from wakeline.operators.reports import flatten_archive
from wakeline.operators.timeline import Timeline
from wakeline.sources.tables import read_table


def history(spark: SparkSession, data_dir: str, costly: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "position_history", costly)


def load_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return Timeline(history(spark, data_dir))


def read_reports(spark: SparkSession, data_dir: str, costly: bool = False) -> DataFrame:
    """Read and flatten the archived position reports."""
    return flatten_archive(read_table(spark, data_dir, "position_reports", costly))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_log", costly=True)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_snapshots", costly=True)


def location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_codes")


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ports")


def read_sea_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sea_zones")


def enricher(spark: SparkSession, data_dir: str, config: Rules = Rules()) -> Enricher:
    return Enricher(location_codes(spark, data_dir), ports(spark, data_dir), config)


def build_reloading_enricher(spark: SparkSession, data_dir: str) -> ReloadingEnricher:
    return ReloadingEnricher(
        lambda: location_codes(spark, data_dir), lambda: ports(spark, data_dir)
    )
