from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, with_task_retry, to_records
from wakeline.llm.mixing import (
    WORD_PATTERN,
    SourceMixer,
    weights_by_source,
    round_robin_weights,
)


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {source: 1 + i % 3 for i, source in enumerate(sources)}, {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in sources if s not in targets
        )
        capped = {
            s: 3 * source_sizes[s]
            for s in sources
            if s not in targets and weights[s] * size_per_weight > 3 * source_sizes[s]
        }
        if not capped:
            return {
                source: targets.get(source, weights[source] * size_per_weight)
                for source in sources
            }
        targets |= capped


def assert_mix_matches_targets(
    plan: list[dict], docs: list[dict], tolerance: float
) -> None:
    source_by_id = {doc["doc_id"]: doc["source"] for doc in docs}
    source_sizes = Counter()
    sampled_sizes = Counter()
    size_by_id = {
        doc["doc_id"]: len(re.findall(WORD_PATTERN, doc["text"] or "")) for doc in docs
    }
    for doc in docs:
        source_sizes[doc["source"]] += size_by_id[doc["doc_id"]]
    targets = reference_targets(source_sizes)
    assert len(plan) == len(docs)
    for row in plan:
        source = source_by_id[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            size_by_id[row["doc_id"]],
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        min_copies = int(targets[source] / source_sizes[source]) if row["size"] else 0
        assert min_copies <= row["copies"] <= min(min_copies + 1, 3)
        sampled_sizes[source] += row["size"] * row["copies"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


def test_plan_redistributes_excess_and_is_independent_of_partitioning(spark, any_size):
    counts = {"Z": 900, "a": 5, "b": 60, "é": 200, None: 130, "c": 0}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_documents_df(
        spark,
        [(n, "w w\x0b" * (1 + n * n % 41), s) for n, s in enumerate(sources)]
        + [(-1, None, "c")],
    )
    plan = SourceMixer(round_robin_weights(1, 2, 3)).plan(docs)
    assert_mix_matches_targets(to_records(plan), to_records(docs), 0.02)
    assert_same_rows(
        SourceMixer(round_robin_weights(1, 2, 3)).plan(docs.repartition(3, "text")),
        plan,
    )


def test_sample_has_fixed_size_and_is_weighted_by_importance(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'web' AS source", "1 + id % 3 AS worth"
    )
    samples = [
        {
            row.doc_id
            for row in SourceMixer(
                round_robin_weights(1), share=0.3, importance="worth", seed=seed
            )
            .apply(docs)
            .collect()
        }
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1] and [len(ids) for ids in samples] == [1800, 1800]
    assert Counter(1 + doc_id % 3 for doc_id in samples[0]) == pytest.approx(
        {1: 300, 2: 600, 3: 900}, rel=0.12
    )


def test_samples_lowest_odds_ratios_despite_task_retries(spark, tmp_path):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "'a b c' AS text", "'web' AS source", "1 + id % 3 AS worth"
    )

    def compute_odds_ratio(row) -> float:
        uniform = ((row.draw % 2**64 >> 12) + 0.5) / 2**52
        inclusion_prob = 150 * row.worth / 1200
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    ranked = sorted(
        docs.selectExpr("*", "xxhash64(doc_id, text, 0) AS draw").collect(),
        key=compute_odds_ratio,
    )
    mixed_df = SourceMixer(
        round_robin_weights(1), share=1.25, importance="worth"
    ).apply(with_task_retry(docs, tmp_path))
    assert_same_rows(
        mixed_df.select("doc_id"), [(row.doc_id,) for row in ranked + ranked[:150]]
    )
    assert any(tmp_path.iterdir())


def test_apply_matches_plan_for_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            edge_case_rows() + [(n, "some words " * n, "tiny") for n in range(1, 9)],
        )
    )
    mixer = SourceMixer(weights_by_source({"books": 1, None: 1, "tiny": 0}, others=5))
    planned_copies = Counter()
    mixed_df = mixer.apply(docs)
    for row in mixer.plan(docs).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == docs.columns and set(mixed_df.collect()) <= set(
        docs.collect()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies
    assert [
        planned_copies[doc_id] for doc_id in (1, 900, 901, 902, 904, 905, None)
    ] == [0, 0, 0, 0, 3, 6, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        SourceMixer(round_robin_weights(1))
        .apply(create_documents_df(spark, []))
        .isEmpty()
    )


@pytest.mark.parametrize("share", [0.3, 0.5, 0.7])
def test_heavily_duplicated_row_does_not_change_sample_size(spark, share):
    docs = create_documents_df(
        spark,
        [(7, "the same row")] * 240 + [(n, f"row number {n}") for n in range(100, 160)],
    )
    mixer = SourceMixer(round_robin_weights(1), share=share)
    assert sum(row.copies for row in mixer.plan(docs).collect()) == round(300 * share)
    assert mixer.apply(with_conflicting_columns(docs)).count() == round(300 * share)


def test_sampling_is_deterministic_for_rows_differing_only_in_extra_columns(
    spark, any_size
):
    docs = spark.range(200).selectExpr(
        "7L AS doc_id", "'a b c' AS text", "'web' AS source", "id AS crawl"
    )
    mixer = SourceMixer(round_robin_weights(1), share=1.25)
    mixed_df = mixer.apply(docs)
    assert Counter(Counter(row.crawl for row in mixed_df.collect()).values()) == {
        1: 150,
        2: 50,
    }
    assert_same_rows(mixer.apply(docs.repartition(3, "crawl")), mixed_df)


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs = create_documents_df(spark, [(None, f"text number {n}") for n in range(200)])
    samples = [
        {
            row.text
            for row in SourceMixer(round_robin_weights(1), share=0.5, seed=seed)
            .apply(docs)
            .collect()
        }
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1] and [len(texts) for texts in samples] == [100, 100]
