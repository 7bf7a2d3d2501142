"""Helpers for small test corpora. All texts, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir, to_records, table
from wakeline.session import shared_folder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id node first size score copies identity copy key value count limit number spans form digest".split()

_SYLLABLES = "ka lo mi ne ru sa ti vo wen dor al es in on ur".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + "." if rng.random() < 0.08 else word for word in words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (
            row[0],
            row[1],
            "en",
            (*row, "web")[2],
            None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and an ID collision."""
    rng = random.Random(7)
    duplicate_row = (905, generate_text(rng, 60), "web")
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\r\n ", "web"),
        (903, generate_text(rng, 60_000), "books"),
        (904, "ÄÖ İß 中文 🙂 x\x00y\x1fz", None),
        duplicate_row,
        duplicate_row,
        (906, generate_text(rng, 40), "web"),
        (906, generate_text(rng, 50), "books"),
        (None, generate_text(rng, 70), "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "a.b"))
    )


def load_table_records(
    spark: SparkSession, name: str, scale_factor: str = "sf0.01"
) -> list[dict]:
    return to_records(
        spark.read.parquet(f"{get_data_dir(scale_factor)}/{name}.parquet")
    )


def run_sql(query: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(query).arrow().read_all()


def list_scratch_tables(spark: SparkSession) -> set[str]:
    return {
        path.name
        for path in Path(shared_folder(spark).removeprefix("file:")).glob("scratch-*")
    }


def get_input_scratch_tables(df: DataFrame) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles() if "/scratch-" in file}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
