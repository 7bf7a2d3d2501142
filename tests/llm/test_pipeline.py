"""Tests for the corpus pipeline stages. The credential in the test data is fake."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table, to_sorted_tuples
from wakeline.sources.scratch import materialize_to_scratch


def run_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_scratch(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name):
    rng = random.Random(0)
    stage = dict(corpus_pipeline.STAGES)[name]
    secret = "0123456789abcdef"
    good_rows = [(n, generate_text(rng, 40 + 30 * n), "web") for n in range(40)] + [
        (40, f"{generate_text(rng, 90)} {secret}", "web")
    ]
    spam_rows = [(n, "BUY!! NOW!! " * n, "web") for n in range(50, 60)]
    rows = good_rows + spam_rows + edge_case_rows()
    labels = [(row[0], int(row not in spam_rows)) for row in rows]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows)).drop("n_chars")
    result = stage(spark, docs, str(tmp_path))

    if name == "tokenize":
        digests = [
            (doc_id, not text, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text, _ in rows
        ]
        assert_same_rows(
            result.selectExpr("doc_id", "n_tokens = 0", "decoded_sha256"), digests
        )
    else:
        row_counts = Counter(
            to_sorted_tuples(result.select("doc_id", "text", "source"))
        )
        assert result.dtypes == docs.dtypes and set(
            result.select(*CONFLICTING_COLUMN_NAMES).collect()
        ) == {("mine",) * len(CONFLICTING_COLUMN_NAMES)}
        if name == "quality":
            assert (
                all(
                    row_counts[row] == (row in good_rows)
                    for row in good_rows + spam_rows
                )
                and row_counts[edge_case_rows()[5]] == 2
            )
        elif name == "near_duplicates":
            # Texts with no words form one duplicate group, and the spam texts form another.
            assert row_counts == Counter(
                {row for row in rows if row[0] not in (901, 902, *range(51, 60))}
            )
        elif name == "secrets":
            assert row_counts == Counter(
                (doc_id, text and text.replace(secret, "<SECRET>"), *rest)
                for doc_id, text, *rest in rows
            )
        else:
            # The null source is small, so it hits the 3x upsampling cap; "web" is upsampled between 2x and 3x.
            assert [row_counts[row] for row in edge_case_rows()[:3]] == [
                0,
                0,
                0,
            ] and row_counts[edge_case_rows()[4]] == 3
            assert {row_counts[row] for row in good_rows + spam_rows} == {2, 3}
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
