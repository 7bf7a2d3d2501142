"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderators confirm toxic texts but rarely label clean ones. Unlabelled text is a mixture of both classes, so given the
class prior, the negative-class loss is the loss on unlabelled text minus the prior times the loss on confirmed text.
A flexible model can overfit and drive this estimate below zero; when that happens, training uses gradient ascent on it.

Features are language-agnostic words and word prefixes. Spark selects those that are overrepresented in the confirmed
texts, a linear model over them is trained in NumPy, and each text is scored in full without a shuffle.

Summing over a whole text would let incidental feature matches flag any sufficiently long text. The model therefore
scores sliding windows of words with 50% overlap. A text's score is its maximum window score minus a length penalty,
which corrects for taking the maximum over many windows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import text_or_empty
from wakeline.llm.labels import sample_by_id_hash, join_document_text
from wakeline.llm.texts import offsets
from wakeline.sources.scratch import ScratchSpace

# A feature is a fixed-length prefix of a "$"-terminated word, or the whole word (None).
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, None)
_TEXT_BYTES_AT_ONCE = 4 << 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Feature selection minimums: confirmed document frequency, log-likelihood ratio, and estimated precision.
_LEAST_CONFIRMED = 3
_LEAST_EVIDENCE = 4.0
_LEAST_TOXIC_SHARE = 1 / 3
# Maximum number of distinct words per text that count towards a shared prefix.
_MAX_WORD_FORMS = 3
_REGULARIZATION_STRENGTH = 0.05
_WINDOW_SIZE_WORDS = 400
# Length penalty: multiplied by ln(text length in windows) and subtracted from the text's log-odds.
_ALLOWANCE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Features and their weights, with the intercept last. Surrounding clean text does not dilute a toxic passage."""

    features: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_confirmed: int = 10_000,
        max_unlabelled: int = 40_000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Train on unlabelled ``docs`` and the ``confirmed`` toxic ids; ``prior`` is the toxic fraction of ``docs``.

        Training uses at most ``max_confirmed`` and ``max_unlabelled`` documents, sampled by id hash, and every
        feature that passes the selection thresholds. Rows with a null id are dropped, and the sample is deduplicated
        by id and by text. If there are no confirmed documents or no discriminative features, the model predicts the
        prior for every text.
        """
        ids = docs.select(F.col(id_col).alias("id")).dropna().distinct()
        positives = sample_by_id_hash(
            ids.join(confirmed.select(F.col(id_col).alias("id")), "id", "semi"),
            max_confirmed,
        )
        sample = positives.select(
            "id", F.lit(1).alias("confirmed"), F.lit(0).alias("unlabelled")
        ).union(
            sample_by_id_hash(ids, max_unlabelled, seed=1).select(
                "id", F.lit(0), F.lit(1)
            )
        )
        scratch = ScratchSpace()
        label_aggs = [
            F.max(label).alias(label) for label in ("confirmed", "unlabelled")
        ]
        # Scan the corpus once; all later passes read only the sampled texts.
        sampled_docs = join_document_text(
            docs, sample.groupBy("id").agg(*label_aggs), id_col, text_col
        )
        sampled_docs = scratch.keep(sampled_docs.withColumn("hash", F.xxhash64("text")))
        # Deduplicate by text hash, keeping the lowest id: copies of a toxic text would inflate all its word counts.
        by_id = sampled_docs.groupBy("id").agg(F.min("hash").alias("hash"), *label_aggs)
        sample = scratch.keep(
            by_id.groupBy("hash").agg(F.min("id").alias("id"), *label_aggs)
        )
        texts = sampled_docs.select("id", "hash", "text").join(
            F.broadcast(sample), ["id", "hash"]
        )

        n_confirmed, n_unlabelled = (
            n or 0 for n in sample.agg(F.sum("confirmed"), F.sum("unlabelled")).first()
        )
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        features = (
            _select_discriminative_features(texts, n_confirmed, n_unlabelled, prior)
            if n_confirmed
            else []
        )
        weights = (
            _train_weights(_build_training_set(texts, features), len(features), prior)
            if features
            else _initial_weights(0, prior)
        )
        scratch.drop(sampled_docs, sample)
        return cls(features, weights)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. The text must not be null."""
        # Capture plain values in the UDF closure: ``self`` would pull in the training code, which cannot be pickled.
        features, weights = self.features, self.weights

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            margins = [
                _DesignMatrix.of(*_find_feature_occurrences(chunk, features)).margins(
                    weights
                )
                for _, chunk in _iter_text_chunks(texts)
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return score_batch(text.cast("binary"))

    def classify(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id, ``score`` and ``predicted`` (1 if the score is at least 0.5).

        Null text is treated as empty and scores like any text with no features. Long texts are not truncated; they
        are scored by their highest-scoring window. Ids pass through unchanged, duplicate rows get the same score,
        empty input returns no rows, and other columns are not read.
        """
        scored = docs.select(id_col, self.score(text_or_empty(text_col)).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class _DesignMatrix:
    """A sparse window-by-feature matrix of log-scaled counts. Windows with no features are omitted.

    ``text`` holds the text index of each window, in sorted order, and ``n_words`` holds each text's word count.
    """

    window: np.ndarray
    feature: np.ndarray
    values: np.ndarray
    text: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(
        cls,
        text_idx: np.ndarray,
        positions: np.ndarray,
        feature_idx: np.ndarray,
        n_words: np.ndarray,
    ) -> _DesignMatrix:
        """Build the matrix from feature occurrences and their word positions. Each word falls in two windows."""
        second_window_keys = (
            text_idx.astype(np.int64) << 32 | positions // (_WINDOW_SIZE_WORDS // 2) + 1
        )
        window_keys, window_idx = np.unique(
            np.append(second_window_keys - 1, second_window_keys), return_inverse=True
        )
        cell_keys, counts = np.unique(
            window_idx << 32 | np.tile(feature_idx, 2), return_counts=True
        )
        return cls(
            *np.divmod(cell_keys, 1 << 32),
            np.log2(1 + counts),
            window_keys >> 32,
            n_words,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self._worst(weights)[0] + weights[-1]

    def slopes(self, margin_grads: np.ndarray, weights: np.ndarray) -> np.ndarray:
        window_grads = np.zeros(len(self.text))
        top_windows = self._worst(weights)[1]
        window_grads[top_windows] = margin_grads[self.text[top_windows]]
        feature_grads = np.bincount(
            self.feature, self.values * window_grads[self.window], len(weights) - 1
        )
        return np.append(feature_grads, margin_grads.sum())

    def _worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's length-penalised score and top window. Ties go to the window with the most features."""
        window_scores = np.bincount(
            self.window, self.values * (weights[self.feature] + 1e-9), len(self.text)
        )
        text_scores = np.zeros(len(self.n_words))
        np.maximum.at(text_scores, self.text, window_scores)
        top_windows = np.flatnonzero(window_scores == text_scores[self.text])
        top_windows = top_windows[np.diff(self.text[top_windows], prepend=-1) > 0]
        text_scores[self.text[top_windows]] -= _ALLOWANCE * np.log(
            np.maximum(self.n_words[self.text[top_windows]] / _WINDOW_SIZE_WORDS, 1)
        )
        return text_scores, top_windows


def _find_feature_occurrences(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's text index, word position and feature index, ordered by text, plus words per text."""
    text_idx, word_idx, words = _words(texts)
    vocabulary = pa.array(features, pa.string())
    n_words = np.bincount(text_idx, minlength=len(texts))
    word_features = np.column_stack(
        [
            pc.index_in(prefixes, vocabulary).fill_null(-1)
            for prefixes in _iter_prefix_features(words)
        ]
    )
    matched_tokens = np.flatnonzero((word_features >= 0).any(1)[word_idx])
    match_idx, prefix_idx = np.nonzero(word_features[word_idx[matched_tokens]] >= 0)
    token_idx = matched_tokens[match_idx]
    return (
        text_idx[token_idx],
        token_idx - offsets(n_words)[text_idx[token_idx]],
        word_features[word_idx[token_idx], prefix_idx],
        n_words,
    )


def _iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split the texts into chunks of bounded byte size and yield (start index, chunk) pairs."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _TEXT_BYTES_AT_ONCE, prepend=-1)
    ).tolist()
    return (
        (start, texts[start:stop])
        for start, stop in zip(starts, [*starts[1:], len(texts)])
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's text index and dictionary index, plus the dictionary, lowercased and without punctuation."""
    token_lists = pc.ascii_split_whitespace(
        pa.array(
            [text.as_py().translate(_PUNCTUATION_TO_SPACE) for text in texts],
            pa.string(),
        )
    )
    tokens = token_lists.flatten()
    non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(non_empty).dictionary_encode()
    words = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[\pP\pS\pZ]", ""
    )
    text_idx = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    return (
        text_idx,
        encoded.indices.to_numpy(),
        pc.binary_join_element_wise(words, "$", ""),
    )


def _iter_prefix_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words' prefixes of each length (null unless the word is longer), then the whole words."""
    lengths = pc.utf8_length(words)
    for length in _PREFIX_LENGTHS:
        if length is None:
            yield words
        else:
            yield pc.if_else(
                pc.greater(lengths, length),
                pc.utf8_slice_codeunits(words, 0, length),
                None,
            )


def _select_discriminative_features(
    texts: DataFrame, n_confirmed: int, n_unlabelled: int, prior: float
) -> list[str]:
    """Return the features strongly overrepresented in confirmed texts. The confirmed sample bounds their number.

    A stem counts once per inflected form, so a few texts can be enough to select it. A repeated word counts once
    per text.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, chunk in _iter_text_chunks(batch["text"]):
                text_idx, word_idx, words = _words(chunk)
                encoded_words = words.dictionary_encode()
                word_idx = encoded_words.indices.to_numpy().astype(np.int64)[word_idx]
                word_idx, text_idx = np.divmod(
                    np.unique(word_idx * len(chunk) + text_idx), len(chunk)
                )
                for prefixes in _iter_prefix_features(encoded_words.dictionary):
                    encoded_prefixes = prefixes.dictionary_encode()
                    feature_idx = (
                        encoded_prefixes.indices.fill_null(-1)
                        .to_numpy()
                        .astype(np.int64)[word_idx]
                    )
                    pair_keys, n_forms = np.unique(
                        (feature_idx * len(chunk) + text_idx)[feature_idx >= 0],
                        return_counts=True,
                    )
                    (feature_idx, row_idx), capped_counts = np.divmod(
                        pair_keys, len(chunk)
                    ), np.minimum(n_forms, _MAX_WORD_FORMS)
                    is_confirmed, is_unlabelled = (
                        batch[label].to_numpy()[start + row_idx]
                        for label in ("confirmed", "unlabelled")
                    )
                    totals = (
                        np.bincount(feature_idx, n, len(encoded_prefixes.dictionary))
                        for n in (
                            is_confirmed,
                            is_confirmed * capped_counts,
                            is_unlabelled * capped_counts,
                        )
                    )
                    columns = [
                        encoded_prefixes.dictionary,
                        *(total.astype(np.int64) for total in totals),
                    ]
                    yield pa.record_batch(
                        columns, ["feature", "holders", "seen", "around"]
                    )

    input_df = texts.select(F.col("text").cast("binary"), "confirmed", "unlabelled")
    counts = input_df.mapInArrow(
        count_features, "feature string, holders bigint, seen bigint, around bigint"
    ).groupBy("feature")
    counts = counts.agg(
        *(F.sum(name).alias(name) for name in ("holders", "seen", "around"))
    )
    # Compare the observed count in confirmed texts with the count expected by chance, using a log-likelihood ratio.
    observed = F.col("seen")
    expected = (F.col("around") + 1) * n_confirmed / (n_unlabelled + 1)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    candidates = counts.filter(
        (F.col("holders") >= _LEAST_CONFIRMED) & (observed > expected)
    )
    selected = candidates.filter(
        (prior * observed / expected >= _LEAST_TOXIC_SHARE)
        & (log_likelihood_ratio >= _LEAST_EVIDENCE)
    )
    return sorted(feature for (feature,) in selected.select("feature").collect())


def _build_training_set(
    texts: DataFrame, features: list[str]
) -> tuple[_DesignMatrix, np.ndarray, np.ndarray]:
    """Return the design matrix of the sampled texts, with their confirmed and unlabelled indicator arrays."""

    @F.arrow_udf("struct<place: array<int>, feature: array<int>, n_words: bigint>")
    def extract_features(texts: pa.Array) -> pa.Array:
        structs = []
        for _, chunk in _iter_text_chunks(texts):
            text_idx, *occurrences, n_words = _find_feature_occurrences(chunk, features)
            list_offsets = np.searchsorted(text_idx, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
                for values in occurrences
            ]
            structs.append(
                pa.StructArray.from_arrays(
                    [*list_arrays, n_words], ["place", "feature", "n_words"]
                )
            )
        return pa.concat_arrays(structs)

    features_df = texts.select(
        "id",
        "confirmed",
        "unlabelled",
        extract_features(F.col("text").cast("binary")).alias("found"),
    )
    table = (
        features_df.distinct()
        .select("id", "confirmed", "unlabelled", "found.*")
        .toArrow()
        .sort_by("id")
    )
    design = _DesignMatrix.of(
        pc.list_parent_indices(table["feature"].combine_chunks()).to_numpy(),
        pc.list_flatten(table["place"]).to_numpy(),
        pc.list_flatten(table["feature"]).to_numpy(),
        table["n_words"].to_numpy(),
    )
    return design, table["confirmed"].to_numpy(), table["unlabelled"].to_numpy()


def non_negative_risk(
    margins: np.ndarray, confirmed: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the training gradient for each margin."""
    probs = _sigmoid(margins)
    positive_weights = prior * confirmed / confirmed.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    positive_risk = positive_weights @ (1 - probs)
    negative_risk = (unlabelled_weights - positive_weights) @ probs
    prob_grads = (
        unlabelled_weights - 2 * positive_weights
        if negative_risk >= 0
        else positive_weights - unlabelled_weights
    )
    return positive_risk + max(negative_risk, 0.0), prob_grads * probs * (1 - probs)


def _train_weights(
    examples: tuple[_DesignMatrix, np.ndarray, np.ndarray],
    n_features: int,
    prior: float,
    steps: int = 600,
) -> np.ndarray:
    """Fit the weights with full-batch Adam.

    Feature weights are constrained to be non-negative. L2 regularization favours features shared by many texts
    over large weights on words that happen to occur in a few.
    """
    design, confirmed, unlabelled = examples
    weights = _initial_weights(n_features, prior)
    l2_penalty = np.append(
        np.full(n_features, _REGULARIZATION_STRENGTH * prior / confirmed.sum()), 0.0
    )
    first_moment = np.zeros(len(weights))
    second_moment = np.zeros(len(weights))
    for step in range(1, steps + 1):
        _, margin_grads = non_negative_risk(
            design.margins(weights), confirmed, unlabelled, prior
        )
        gradient = design.slopes(margin_grads, weights) + l2_penalty * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            0.05
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights[:n_features] = np.maximum(weights[:n_features], 0)
    return weights


def _initial_weights(n_features: int, prior: float) -> np.ndarray:
    return np.append(np.zeros(n_features), np.log(prior / (1 - prior)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
