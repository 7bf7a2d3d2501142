"""Test the fill-in-the-middle (FIM) transform against a list-slicing reference, and check that it is reversible."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records
from wakeline.llm.infilling import FillInMiddle
from wakeline.llm.wavelets import WaveletMatrix

UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"\S*\s|\S+", "character": r"."}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str, fim: FillInMiddle) -> tuple:
    units = re.findall(UNIT_PATTERNS[fim.unit], text, re.ASCII | re.DOTALL)
    digest = sha256(f"{fim.seed}:{'' if doc_id is None else doc_id}")
    split_hash_a, split_hash_b, sample_hash, format_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in fim.markers)
        or sample_hash % 100 >= fim.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    parts = [
        "".join(part)
        for part in (
            units[:middle_start],
            units[middle_end:],
            units[middle_start:middle_end],
        )
    ]
    prefix, suffix, middle = (marker + part for marker, part in zip(fim.markers, parts))
    fim_format, output = (
        ("spm", suffix + prefix)
        if format_hash % 100 < fim.spm_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), fim_format, len(parts[0]), len(parts[2]), output + middle


@pytest.mark.parametrize("n_symbols", [1, 2, 4, 7])
def test_wavelet_matrix_range_counts_match_brute_force(n_symbols):
    rng = np.random.default_rng(0)
    symbols = rng.integers(n_symbols, size=640).astype(np.uint8)
    starts, stops = np.sort(
        [[0, *rng.integers(641, size=200)], [640, *rng.integers(641, size=200)]], axis=0
    )
    for symbol in range(n_symbols):
        expected = [
            (symbols[start:stop] == symbol).sum() for start, stop in zip(starts, stops)
        ]
        assert (
            WaveletMatrix(symbols, n_symbols).count(symbol, starts, stops).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "how",
    [
        FillInMiddle(),
        FillInMiddle("word", 70, 20, 1),
        FillInMiddle("character", markers=("«a", "«b", "«c")),
    ],
)
def test_round_trips_edge_case_texts(spark, how):
    rng = random.Random(0)
    fragments = [
        "\n",
        "\r\n",
        " ",
        "a",
        "é",
        "中",
        "🙂",
        "\x85",
        "\x00",
        "<",
        "<M",
        "P>",
        ">",
        "«",
    ]
    rows = [
        (n - 50, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for n in range(600)
    ]
    rows += [
        *edge_case_rows(),
        (1, "a<S>b\nc"),
        (2, "\n" * 70_000),
        (2**63 - 1, "one\ntwo\n"),
    ]
    transformed_df = how.apply(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    restored_df = transformed_df.withColumn(
        "restored", how.restored(F.col("output"), F.col("form"))
    )
    assert_same_rows(
        restored_df,
        [
            (*reference_infill(doc_id, text or "", how), text or "")
            for doc_id, text, *_ in rows
        ],
    )
    assert how.apply(create_documents_df(spark, [])).isEmpty()


def test_rearrange_preserves_rows_and_schema(spark):
    def build_expected_row(doc: dict) -> tuple:
        text = doc["text"] and reference_infill(doc["doc_id"], doc["text"], fim)[-1]
        return tuple({**doc, "text": text}.values())

    fim = FillInMiddle()
    rows = [*edge_case_rows(), (1, "a<S>b\nc"), (2, "one\ntwo\nthree")]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumns(
        {"form": F.lit("mine"), "output": F.lit("mine")}
    )
    result = fim.rearrange(docs)
    assert result.dtypes == docs.dtypes and fim.rearrange(docs.limit(0)).isEmpty()
    assert_same_rows(result, map(build_expected_row, to_records(docs)))


@pytest.mark.parametrize(
    "markers",
    [("a", "ab", "c"), ("<P|", "|S>", "<M>"), ("##", "<S>", "<M>"), ("", "b", "c")],
)
def test_rejects_overlapping_markers(markers):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(markers=markers)
