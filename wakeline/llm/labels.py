"""Helpers for preparing labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import text_or_empty
from wakeline.session import materialize


def is_in_fold(key_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the stringified key, modulo ``n_folds``, equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def get_consistent_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return one (id, label) row per labelled document in ``docs``, materialized to shared storage.

    Only 0 and 1 are valid labels. Labels are deduplicated, and documents with conflicting labels are dropped.
    """
    valid_df = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")
    )
    consistent_df = (
        valid_df.groupBy("id")
        .agg(F.min("y").alias("label"), F.max("y").alias("most"))
        .filter("label = most")
    )
    return materialize(
        consistent_df.join(
            docs.select(F.col(id_col).alias("id")).distinct(), "id"
        ).select("id", "label")
    )


def sample_by_id_hash(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``id``."""
    return df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_rows)


def join_document_text(
    docs: DataFrame,
    sample_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add document text to ``sample_df`` (id, ...), which is broadcast to avoid a shuffle and so must be small."""
    return docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    ).join(F.broadcast(sample_df), "id")
