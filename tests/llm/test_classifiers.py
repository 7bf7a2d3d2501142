"""Test the quality and toxicity classifiers on held-out labels. All spam and insults here are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table
from wakeline.llm import quality, toxicity
from wakeline.llm.labels import get_consistent_labels
from wakeline.llm.quality import QualityFilter, Ranker, build_preference_pairs
from wakeline.llm.toxicity import ToxicityModel, non_negative_risk


def test_keeps_only_consistent_labels_for_known_documents(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 0),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    docs = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 1, 2, 3, 4, None)]
    )
    assert_same_rows(
        get_consistent_labels(docs, table(spark, "doc_id bigint, y int", labels), "y"),
        [(1, 1), (3, 0)],
    )


def test_learns_ranking_from_pairs_and_filters_at_quantile(spark):
    rng = random.Random(0)

    def generate_noisy_text(noise_rate: float) -> str:
        return " ".join(
            word + "$$$" if rng.random() < noise_rate else word
            for word in generate_text(rng, 300).split()
        )

    docs = create_documents_df(
        spark, [(n, generate_noisy_text(n / 400)) for n in range(400)]
    )
    pairs = [sorted(rng.sample(range(0, 400, 2), 2)) for _ in range(600)] + [
        (None, 2),
        (2, 2),
        (9999, 2),
    ]
    ranker = Ranker.fit(docs, table(spark, "better bigint, worse bigint", pairs))
    quality_filter = QualityFilter.fit(docs, ranker, reject_share=0.25)
    held_out_scores = sorted(
        (row.doc_id, row.score)
        for row in quality_filter.scores().collect()
        if row.doc_id % 2
    )
    assert (
        np.corrcoef(
            np.argsort([-score for _, score in held_out_scores]), np.arange(200)
        )[0, 1]
        > 0.97
    )
    accepted_ids = {row.doc_id for row in quality_filter.keep(docs).collect()}
    assert len(accepted_ids) == pytest.approx(300, abs=2)
    assert accepted_ids == {
        row.doc_id for row in quality_filter.scores().collect() if row.predicted
    }


def test_quality_filter_handles_edge_cases_and_missing_labels(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 80) if n % 5 else "BUY!! NOW!! " * (10 + n))
        for n in range(100)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows()))
    labels = table(
        spark, "id bigint, label int", [(n, int(n % 5 > 0)) for n in (*range(60), 906)]
    )
    quality_filter = QualityFilter.fit(
        docs, Ranker.fit(docs, build_preference_pairs(labels)), labels=labels
    )
    scores = quality_filter.scores().collect()
    assert len(scores) == 110 and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (900, 901)}) == 1
    assert all(
        row.predicted == (row.doc_id % 5 > 0)
        for row in scores
        if row.doc_id in range(100)
    )
    assert quality_filter.keep(docs).columns == docs.columns

    for train_docs, train_labels in (
        (docs, labels.filter("label = 1")),
        (docs.limit(0), labels),
    ):
        untrained_filter = QualityFilter.fit(
            train_docs,
            Ranker.fit(train_docs, build_preference_pairs(train_labels)),
            labels=train_labels,
        )
        assert untrained_filter.keep(train_docs).count() == train_docs.count()


def test_risk_is_prior_corrected_and_non_negative():
    positive = np.array([1, 1, 0, 0, 0, 0])
    unlabelled = np.array([0, 0, 1, 1, 1, 1])
    assert non_negative_risk(np.zeros(6), positive, unlabelled, 0.25)[
        0
    ] == pytest.approx(0.5)
    assert (
        non_negative_risk(
            np.array([30, 30, 30, -30, -30, -30.0]), positive, unlabelled, 0.25
        )[0]
        < 1e-9
    )
    risk, gradient = non_negative_risk(
        np.array([5, 5, -5, -5, -5, -5.0]), positive, unlabelled, 0.25
    )
    assert 0 < risk < 0.01 and (gradient[:2] > 0).all() and (gradient[2:] < 0).all()


def test_detects_unlabelled_toxicity_including_at_end_of_long_text(spark):
    rng = random.Random(0)
    insults = ["Dolt!", "nitwit,", "«Trottel»"]
    rows = [
        (
            n,
            " ".join(
                [generate_text(rng, 60), *rng.choices(insults, k=0 if n % 8 else 2)]
            ),
        )
        for n in range(800)
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows()))
    positives_df = table(
        spark, "doc_id bigint", zip([*range(0, 400, 8), 8, None, 5000])
    )
    model = ToxicityModel.fit(docs, positives_df, prior=1 / 8)
    held_out_df = with_conflicting_columns(
        create_documents_df(spark, [(-8, generate_text(rng, 9000) + " DOLT dolt")])
    )
    scores = model.classify(docs.unionByName(held_out_df))
    assert scores.filter("score BETWEEN 0 AND 1").count() == 811
    assert {row.doc_id for row in scores.collect() if row.predicted} == set(
        range(-8, 800, 8)
    )


def test_risk_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    occurrences = (
        np.sort(rng.integers(40, size=300)),
        rng.integers(2000, size=300),
        rng.integers(6, size=300),
    )
    design = toxicity._DesignMatrix.of(*occurrences, np.full(40, 2000))
    weights = np.append(rng.uniform(0.2, 1, 6), -2)
    label_masks = (np.arange(40) < 10) * 1, np.ones(40)

    def compute_risk(params: np.ndarray) -> tuple[float, np.ndarray]:
        return non_negative_risk(design.margins(params), *label_masks, 0.2)

    numerical_gradient = [
        (compute_risk(weights + step)[0] - compute_risk(weights - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert design.slopes(compute_risk(weights)[1], weights) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_logistic_regression_recovers_preference_odds():
    differences = np.array([[1.0, 0], [-1, 0], [0, 1], [0, -1]])
    weights = quality._fit_logistic_regression(
        differences, counts=np.array([3.0, 1, 1, 4]), penalty=1e-10
    )
    assert np.exp(weights) == pytest.approx([3, 1 / 4], rel=1e-4)


def test_learns_stem_with_varying_suffixes_from_four_positives(spark):
    rng = random.Random(0)
    suffixes = "a e o en er es ung isch lich heit".split()

    def generate_insults(n: int) -> list[str]:
        if n % 8:
            return []
        return (
            ["Dolt", "nitwit"]
            if n % 80
            else ["trottel" + suffix for suffix in rng.sample(suffixes, 3)]
        )

    docs = create_documents_df(
        spark,
        [
            (n, " ".join([generate_text(rng, 60), *generate_insults(n)]))
            for n in range(800)
        ],
    )
    model = ToxicityModel.fit(
        docs, table(spark, "doc_id bigint", zip(range(0, 320, 8))), prior=1 / 8
    )
    assert {
        row.doc_id for row in model.classify(docs).collect() if row.predicted
    } == set(range(0, 800, 8))


def test_scores_default_to_prior_without_positives(spark):
    empty_df = table(spark, "doc_id bigint", [])
    for docs in (
        create_documents_df(spark, edge_case_rows()),
        create_documents_df(spark, []),
    ):
        scores = [
            row.score
            for row in ToxicityModel.fit(docs, empty_df, prior=0.1)
            .classify(docs)
            .collect()
        ]
        assert scores == pytest.approx([0.1] * docs.count())


def test_toxicity_model_scores_on_executors_using_only_features_and_weights(spark):
    model = ToxicityModel(["grumblewort$"], np.array([3.0, -2.0]))
    scored_df = model.classify(
        create_documents_df(
            spark, [(1, "You Grumblewort!"), (2, "good morning"), (3, None)]
        )
    )
    expected = [(1, 0.731, 1), (2, 0.119, 0), (3, 0.119, 0)]
    assert_same_rows(
        scored_df.selectExpr("doc_id", "round(score, 3)", "predicted"), expected
    )
