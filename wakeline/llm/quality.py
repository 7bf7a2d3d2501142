"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

The model assigns each text a strength that is linear in its features, such that the odds of preferring one text to
another are the exponential of their strength difference. It is trained on preference pairs with logistic loss on the
feature differences. Pairs carry no information about an absolute quality cutoff, so the threshold is a quantile of
the strengths of all documents. Features describe the form of the whole text, not its language or topic.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import PACKED_ROW_COL, packed, text_or_empty, unpack_rows
from wakeline.llm.labels import sample_by_id_hash, join_document_text
from wakeline.llm.vectors import to_list_array, to_padded_matrix
from wakeline.session import materialize
from wakeline.sources.scratch import materialize_to_scratch

_LETTER, _CAPITAL, _DIGIT, _SPACE, _BREAK, _STOP, _SYMBOL = range(7)
_N_FEATURES = 16
# Each feature gets hinge terms at these quantiles, so that strength is piecewise linear in the feature.
_KNOT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)
# Strengths are clipped and quantized to this grid, so that their exact histogram has bounded size.
_STEP, _LIMIT = 0.01, 100.0


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model: the spline knots, and the mean and weight of each basis term."""

    knots: np.ndarray
    centres: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 40_000,
        penalty: float = 1e-4,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Ranker:
        """Fit on at most ``max_pairs`` of the ``preferences`` (better, worse), which reference ids in ``docs``.

        Pairs with a null or unknown id are ignored, and pairs are deduplicated. If several texts share an id, only
        one is used. With no valid pairs, all texts get the same strength.
        """
        pairs = preferences.select(F.struct("better", "worse").alias("id")).distinct()
        pairs = materialize(
            sample_by_id_hash(
                pairs.filter(F.col("id.better") != F.col("id.worse")), max_pairs
            ).select("id.*")
        )
        doc_ids = pairs.select(
            F.explode(F.array("better", "worse")).alias("id")
        ).distinct()

        @F.arrow_udf("array<double>")
        def features_udf(texts: pa.Array) -> pa.Array:
            return to_list_array(extract_text_features(texts))

        doc_features = join_document_text(docs, doc_ids, id_col, text_col).select(
            "id", features_udf(F.col("text").cast("binary"))
        )
        doc_features = (
            doc_features.toDF("id", "features")
            .groupBy("id")
            .agg(F.min("features"))
            .toArrow()
            .sort_by("id")
        )
        index_by_id = {
            doc_id: index for index, doc_id in enumerate(doc_features["id"].to_pylist())
        }
        index_pairs = sorted(
            (index_by_id[a], index_by_id[b])
            for a, b in pairs.collect()
            if a in index_by_id and b in index_by_id
        )
        if not index_pairs:
            n_terms = _N_FEATURES * (len(_KNOT_QUANTILES) + 1)
            return cls(
                np.zeros((len(_KNOT_QUANTILES), _N_FEATURES)),
                np.zeros(n_terms),
                np.zeros(n_terms),
            )

        feature_matrix, (better, worse) = (
            to_padded_matrix(doc_features[1], _N_FEATURES),
            np.array(index_pairs).T,
        )
        knots = np.quantile(feature_matrix, _KNOT_QUANTILES, axis=0)
        basis = _expand_spline_basis(feature_matrix, knots)
        # All basis terms of a feature share its scale, so that the L2 penalty favours few, small slope changes.
        scales = np.tile(
            np.maximum(feature_matrix.std(0), 0.01), len(_KNOT_QUANTILES) + 1
        )
        weights = _fit_logistic_regression(
            (basis[better] - basis[worse]) / scales, np.ones(len(index_pairs)), penalty
        )
        return cls(knots, basis.mean(0), weights / scales)

    def strength(self, text: Column) -> Column:
        """Return the Bradley-Terry strength of a non-null text column."""

        @F.arrow_udf("double")
        def strength_udf(texts: pa.Array) -> pa.Array:
            raw_strengths = (
                (
                    _expand_spline_basis(extract_text_features(texts), self.knots)
                    - self.centres
                )
                * self.weights
            ).sum(1)
            return pa.array(
                np.round(np.clip(raw_strengths, -_LIMIT, _LIMIT) / _STEP) * _STEP
            )

        return strength_udf(text.cast("binary"))


def build_preference_pairs(
    labels: DataFrame, max_per_label: int = 10_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (better, worse) pairs from labels (id, label), sampling at most ``max_per_label`` ids per label.

    Each sampled document is paired with at least ``pairs_per_doc`` documents of the other label, if that many exist.
    """
    good_ids, poor_ids = (
        [
            doc_id
            for (doc_id,) in sample_by_id_hash(
                labels.filter(F.col("label") == label).select("id"), max_per_label
            ).collect()
        ]
        for label in (1, 0)
    )
    majority_size = max(len(good_ids), len(poor_ids)) if good_ids and poor_ids else 0
    pairs = [
        (good_ids[i % len(good_ids)], poor_ids[(i + shift) % len(poor_ids)])
        for shift in range(pairs_per_doc)
        for i in range(majority_size)
    ]
    id_type = labels.schema["id"].dataType.simpleString()
    columns = {
        "better": [pair[0] for pair in pairs],
        "worse": [pair[1] for pair in pairs],
    }
    return labels.sparkSession.createDataFrame(
        pa.table(columns), f"better {id_type}, worse {id_type}"
    )


@dataclass(frozen=True)
class QualityFilter:
    """A ranker, the strengths (id, strength) of all documents, and the quantile threshold used to filter them."""

    ranker: Ranker
    strengths: DataFrame
    reject_share: float
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ranker: Ranker,
        reject_share: float | None = None,
        labels: DataFrame | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
        with_rows: bool = False,
    ) -> QualityFilter:
        """Set the threshold at the exact ``reject_share`` quantile of all document strengths.

        If ``reject_share`` is omitted, it is estimated from ``labels`` (id, label): strengths are calibrated to
        probabilities of low quality and averaged over all documents, so a cleaner corpus loses fewer rows. If the
        labels lack either class, nothing is rejected. Tied documents are all kept or all rejected, whichever is
        closer to the target share. Null text is treated as empty. Empty and very long texts are scored like any
        other, so whether a blank text passes depends on the labels. ``with_rows`` stores each full row alongside
        its strength.
        """
        scored = packed(
            docs, id=F.col(id_col), strength=ranker.strength(text_or_empty(text_col))
        )
        strengths = materialize_to_scratch(
            scored if with_rows else scored.drop(PACKED_ROW_COL)
        )
        values, counts = _columns(strengths.groupBy("strength").count(), 2)
        if reject_share is None:
            if labels is None:
                raise ValueError(
                    "Give a share to reject, or labels to estimate it from."
                )
            label_histogram = (
                strengths.join(labels, "id").groupBy("strength", "label").count()
            )
            reject_share = _estimate_low_quality_fraction(
                values, counts, *_columns(label_histogram, 3)
            )
        cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
        cutoff_index = int(
            np.abs(cumulative_counts - reject_share * cumulative_counts[-1]).argmin()
        )
        edges = (
            np.concatenate([values[:1] - 1, values, values[-1:] + 1])
            if len(values)
            else np.zeros(2)
        )
        return cls(
            ranker,
            strengths,
            reject_share,
            float(edges[cutoff_index] + edges[cutoff_index + 1]) / 2,
        )

    def scores(self, id_col: str = "doc_id") -> DataFrame:
        """Return one row per document with its id, ``score`` and ``predicted`` label.

        The score increases with strength from 0 to 1 and saturates slowly enough to preserve the full ranking. It is
        0.5 at the threshold, at or above which ``predicted`` is 1. Ids are passed through unchanged, duplicate rows
        get the same score, and empty input returns no rows.
        """
        score = 0.5 + F.atan(F.col("strength") - self.threshold) / math.pi
        return self.strengths.select(
            F.col("id").alias(id_col),
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
        )

    def passing(self) -> DataFrame:
        """Return the fitted rows that pass, keeping all columns regardless of name, without rescoring or shuffling."""
        if PACKED_ROW_COL not in self.strengths.columns:
            raise ValueError("Only a filter that was fitted with_rows holds them.")
        return unpack_rows(self.strengths.filter(F.col("strength") >= self.threshold))

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter any DataFrame by the fitted threshold, keeping all columns regardless of name."""
        return docs.filter(
            self.ranker.strength(text_or_empty(text_col)) >= self.threshold
        )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute length, capitalization, symbol, short-word and repetition features for each UTF-8 text."""
    class_table = np.full(256, _SYMBOL, np.uint8)
    chars_by_class = {
        _DIGIT: b"0123456789",
        _SPACE: b" \t\x0b\x0c\r",
        _BREAK: b"\n",
        _STOP: b".,;:?'\"()-",
    }
    for char_class, chars in chars_by_class.items():
        class_table[list(chars)] = char_class
    (
        class_table[ord("a") : ord("z") + 1],
        class_table[ord("A") : ord("Z") + 1],
        class_table[128:],
    ) = (_LETTER, _CAPITAL, _LETTER)
    compressor, class_table = zstandard.ZstdCompressor(level=1), class_table.tobytes()
    return np.array(
        [_compute_features(text.as_py(), class_table, compressor) for text in texts]
    ).reshape(-1, _N_FEATURES)


def _compute_features(
    text: bytes, class_table: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words = text.split()
    lines = text.splitlines()
    char_classes = text.translate(class_table)
    n_words = len(words) or 1
    n_bytes = len(text) or 1
    word_counts = Counter(words)
    class_counts = np.bincount(
        np.frombuffer(char_classes, np.uint8), minlength=_SYMBOL + 1
    )
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        1 - sum(map(len, set(lines))) / (sum(map(len, lines)) or 1) if words else 0.0,
        min(len(compressor.compress(text)) / n_bytes, 1.0),
        class_counts[_LETTER] / n_bytes,
        class_counts[_DIGIT] / n_bytes,
        class_counts[_STOP] / n_bytes,
        class_counts[_SYMBOL] / n_bytes,
        class_counts[_BREAK] / n_words if class_counts[_BREAK] < n_words else 1.0,
        char_classes.count(bytes([_CAPITAL, _CAPITAL])) * 2 / n_bytes,
        char_classes.count(bytes([_SPACE, _CAPITAL])) / n_words,
        char_classes.count(bytes([_SYMBOL, _SPACE])) / n_words,
        sum(count for word, count in word_counts.items() if len(word) <= 3) / n_words,
    ]


def _expand_spline_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


def _fit_logistic_regression(
    signed_features: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss of ``signed_features @ weights`` with Newton's method."""
    sample_weights = counts / counts.sum()
    weights = np.zeros(signed_features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -signed_features @ candidate)
            + penalty / 2 * candidate @ candidate
        )

    while True:
        error_probs = np.exp(-np.logaddexp(0, signed_features @ weights))
        gradient = penalty * weights - signed_features.T @ (
            sample_weights * error_probs
        )
        hessian = (
            signed_features.T * (sample_weights * error_probs * (1 - error_probs))
        ) @ signed_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _estimate_low_quality_fraction(
    strengths: np.ndarray,
    counts: np.ndarray,
    labelled_strengths: np.ndarray,
    labels: np.ndarray,
    label_counts: np.ndarray,
) -> float:
    """Return the mean probability of low quality over ``strengths``, using a logistic fit to the labels."""
    if len(set(labels)) < 2:
        return 0.0
    signed_features = (
        np.column_stack([labelled_strengths, np.ones(len(labels))])
        * (2 * labels - 1)[:, None]
    )
    slope, intercept = _fit_logistic_regression(signed_features, label_counts, 1e-6)
    return float(
        counts @ np.exp(-np.logaddexp(0, slope * strengths + intercept)) / counts.sum()
    )


def _columns(histogram: DataFrame, n_columns: int) -> np.ndarray:
    return np.array(sorted(histogram.collect()), float).reshape(-1, n_columns).T
