"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, source mixing, tokenization.

Each stage consumes the output of the previous one. Stage output is written to shared storage and read back, so losing
an executor only requires recomputing part of a stage. All stages except the last preserve their input columns,
including any extra ones. Every stage returns no rows for empty input, treats null text as empty, and processes the
full text without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import jobs
from wakeline.llm.bpe import BytePairCodec
from wakeline.llm.secret_scan import redact_secrets
from wakeline.sources.scratch import ScratchSpace, tidied


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Identical texts are kept or dropped together. If there are no labels, all documents are kept.
    """
    return jobs.quality_filter(spark, sf_dir, docs, with_rows=True).passing()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Exact duplicate rows are removed too."""
    return jobs.NEAR_DUPLICATES.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target sizes, emitting each row up to three times. Texts with no words are dropped."""
    return jobs.SOURCE_MIX.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the doc_id, token IDs, token count and SHA-256 of the decoded bytes for each input row."""
    return (
        BytePairCodec.from_ranks(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            "ids",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Only the final stage's scratch table is retained."""
    scratch = ScratchSpace()
    docs = jobs.read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        with tidied():
            previous_df, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.drop(previous_df)
    return docs
