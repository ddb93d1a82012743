"""A text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative labels.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text in unknown proportions. A first
model separates trusted documents from the corpus, and the score range containing only positives gives the class prior
(Garg et al., "Mixture Proportion Estimation and PU Learning", 2021). The prior turns the loss on the corpus into an
unbiased estimate of the loss on negatives, and the final model minimises that risk while keeping it non-negative
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The features are surface statistics, such as character classes and repetition, and measures of how frequent a text's
words and their spelling are in the trusted documents.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm.arrays import (
    run_start_mask,
    mix64,
    offsets_to_parent_indices,
    find_runs,
    unpack,
    hash_windows,
)
from wiresift.llm.corpus import (
    broadcast_if_small,
    broadcast_model,
    map_slices,
    store,
    materialize_text_job,
    select_texts,
)
from wiresift.llm.familiarity import NgramFrequencyModel
from wiresift.llm.words import split_words
from wiresift.operators.splitting import sample_rows

MAX_TRAINING_ROWS = 20_000

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()[]{}-/",
    b"#*$%&@^~`+=_\\",
    b"|<>",
)
_HIDDEN_UNITS = 24
_TRAINING_STEPS = 200
_BATCH_SIZE = 2048
_LEARNING_RATE = 0.02
_SCORE_BINS = 200

GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _compute_repetition_ratios(
    hashes: np.ndarray, row_ids: np.ndarray, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the per-row fraction of hashes that are duplicates, then the fraction duplicating the most frequent one."""
    keys = np.sort(row_ids << 44 | (hashes >> np.uint64(20)).view(np.int64))
    starts, counts = find_runs(run_start_mask(keys))
    totals = np.maximum(np.bincount(row_ids, minlength=n_rows), 1)
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, keys[starts] >> 44, counts - 1)
    yield np.bincount(keys[starts] >> 44, counts - 1, n_rows) / totals
    yield max_repeats / totals


def _compute_features(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic features for each text: character classes, word lengths, repetition and size."""
    data, offsets = unpack(texts)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    ratios = [
        byte_counts[:, list(members)].sum(axis=1) / np.maximum(np.diff(offsets), 1)
        for members in _BYTE_CLASSES
    ]
    words = split_words(texts)
    hashes = words.names()
    row_ids = offsets_to_parent_indices(words.offsets)
    n_words = np.maximum(words.counts, 1)
    length_histogram = np.bincount(
        4 * row_ids + np.minimum(words.lengths >> 2, 3), minlength=4 * len(texts)
    )
    ratios += list(length_histogram.reshape(-1, 4).T / n_words)
    within_text = row_ids[:-2] == row_ids[2:]
    ratios += _compute_repetition_ratios(hashes, row_ids, len(texts))
    ratios += _compute_repetition_ratios(
        hash_windows(hashes, 3)[within_text], row_ids[:-2][within_text], len(texts)
    )
    size_features = [
        np.log1p(words.counts),
        16 / (16 + words.counts),
        np.log1p(np.diff(offsets) / n_words),
    ]
    return np.column_stack([*ratios, *size_features]).astype(np.float32)


def extract_text_features(
    docs: DataFrame, ngram_model: NgramFrequencyModel
) -> DataFrame:
    """Return `doc_id` and a `features` vector computed from the full text. No other column affects the features."""
    model_broadcast = broadcast_model(docs.sparkSession, ngram_model)

    def featurize(batch: pa.RecordBatch) -> list:
        matrix = np.column_stack(
            [
                _compute_features(batch["text"]),
                model_broadcast.value.measure(batch["text"]),
            ]
        )
        return [
            batch["doc_id"],
            pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]),
        ]

    return map_slices(
        select_texts(docs), featurize, "doc_id long, features array<float>"
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1).astype(np.float64)


def _apply_to_features(func: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def apply_func(features: pa.Array) -> pa.Array:
        return pa.array(func(_to_feature_matrix(features)))

    return apply_func("features")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities, rounded because a matrix product's low-order bits depend on a row's batch position."""
        return _sigmoid(self._activations(self._inputs(features)) @ self.output).round(
            9
        )

    @classmethod
    def fit(
        cls,
        trusted: np.ndarray,
        unlabelled: np.ndarray,
        gradient_fn: GradientFn,
        seed: int,
    ) -> "Network":
        """Train with Adam. `gradient_fn` returns the loss gradients for the trusted and the unlabelled logits."""
        rng = np.random.default_rng(seed)
        hidden = rng.normal(0, 0.1, (trusted.shape[1] + 1, _HIDDEN_UNITS))
        network = cls(
            unlabelled.mean(axis=0),
            unlabelled.std(axis=0) + 0.02,
            hidden,
            np.zeros(_HIDDEN_UNITS + 1),
        )
        samples = [network._inputs(trusted), network._inputs(unlabelled)]
        # Small trusted sets are easier to overfit, so they need stronger regularisation.
        weight_decay = 0.0005 + 1 / len(trusted)
        moments = [
            np.zeros((2, *weights.shape))
            for weights in (network.hidden, network.output)
        ]
        for step in range(_TRAINING_STEPS):
            batches = [
                (
                    rows[rng.integers(len(rows), size=_BATCH_SIZE)]
                    if len(rows) > _BATCH_SIZE
                    else rows
                )
                for rows in samples
            ]
            inputs = np.concatenate(batches)
            activations = network._activations(inputs)
            logit_grads = np.concatenate(
                gradient_fn(*np.split(activations @ network.output, [len(batches[0])]))
            )
            hidden_grads = np.outer(logit_grads, network.output[:-1]) * (
                activations[:, :-1] > 0
            )
            grads = inputs.T @ hidden_grads, activations.T @ logit_grads
            for weights, grad, (avg, avg_sq) in zip(
                (network.hidden, network.output), grads, moments, strict=True
            ):
                grad[:-1] += weight_decay * weights[:-1]
                avg += 0.1 * (grad - avg)
                avg_sq += 0.01 * (grad**2 - avg_sq)
                weights -= (
                    _LEARNING_RATE
                    * (1 - step / _TRAINING_STEPS)
                    * avg
                    / (np.sqrt(avg_sq) + 1e-8)
                )
        return network

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.clip((features - self.mean) / self.scale, -8, 8),
                np.ones(len(features)),
            ]
        )

    def _activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.maximum(inputs @ self.hidden, 0), np.ones(len(inputs))]
        )


def _balanced_logistic_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the class-balanced logistic loss for trusted versus unlabelled rows."""
    return -_sigmoid(-trusted) / len(trusted), _sigmoid(unlabelled) / len(unlabelled)


def non_negative_risk_gradients(prior: float) -> GradientFn:
    """Return the gradient function of the non-negative PU logistic risk.

    The risk is `prior * R(trusted as positive) + max(0, R(unlabelled as negative) - prior * R(trusted as negative))`.
    The difference can only fall below zero through overfitting, in which case the step does gradient ascent on it.
    """

    def compute_gradients(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, trusted).mean()
        )
        trusted_grad = -prior * _sigmoid(trusted) / len(trusted)
        unlabelled_grad = _sigmoid(unlabelled) / len(unlabelled)
        if negative_class_risk < 0:
            return -trusted_grad, -unlabelled_grad
        return trusted_grad - prior * _sigmoid(-trusted) / len(trusted), unlabelled_grad

    return compute_gradients


def _is_in_first_fold(features: np.ndarray) -> np.ndarray:
    """Assign each row to one of two folds by hash, so that duplicates share a fold."""
    return mix64(features.view(np.uint64)).sum(axis=1) % np.uint64(2) == 0


def estimate_prior(
    examples: DataFrame, trusted: np.ndarray, unlabelled: np.ndarray, seed: int
) -> float:
    """Estimate the positive class prior from the out-of-fold scores of all `examples`, using two folds.

    Above a threshold that no negative reaches, the fraction of corpus rows equals the prior times the fraction of
    trusted rows. The threshold with the lowest upper confidence bound is used. The estimate is reduced by its standard
    error, because an overestimate hides the negative class risk, while a small underestimate only slightly lowers the
    scores of positives.
    """

    def select_fold(sample: np.ndarray, is_first: bool) -> np.ndarray:
        return (
            fold
            if len(fold := sample[_is_in_first_fold(sample) == is_first])
            else sample
        )

    def predict_out_of_fold(features: np.ndarray) -> np.ndarray:
        return np.where(
            _is_in_first_fold(features),
            fold2_model.probabilities(features),
            fold1_model.probabilities(features),
        )

    fold1_model, fold2_model = (
        Network.fit(
            select_fold(trusted, is_first),
            select_fold(unlabelled, is_first),
            _balanced_logistic_gradients,
            seed,
        )
        for is_first in (True, False)
    )
    score_bin = F.floor(_apply_to_features(predict_out_of_fold) * _SCORE_BINS).alias(
        "bin"
    )
    histogram = (
        examples.select(score_bin, "trusted")
        .groupBy("bin")
        .agg(F.count("*"), F.count_if("trusted"))
    )
    return estimate_prior_at_best_threshold(
        [counts for _, *counts in sorted(histogram.collect(), reverse=True)]
    )


def estimate_prior_at_best_threshold(counts: Sequence[Sequence[int]]) -> float:
    """Estimate the prior from `(total, trusted)` counts per score bin, descending. Ties use the highest threshold."""
    cumulative = np.cumsum(counts, axis=0)
    corpus_fraction, trusted_fraction = (
        cumulative[cumulative[:, 1] > 0] / cumulative[-1]
    ).T
    std_error = 0.5 / np.sqrt(cumulative[-1, 1])
    best_index = np.argmin((corpus_fraction + 4 * std_error) / trusted_fraction)
    return float(
        np.clip(
            (corpus_fraction[best_index] - std_error) / trusted_fraction[best_index],
            0.01,
            0.99,
        )
    )


@dataclass(frozen=True)
class QualityClassifier:
    """`prior` is the estimated fraction of high-quality text. If `network` is None, it is used as every row's score."""

    prior: float
    network: Network | None

    def score(self, features: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of high quality, for each row from `extract_text_features`."""
        score = (
            _apply_to_features(self.network.probabilities)
            if self.network
            else F.lit(self.prior)
        )
        return features.select("doc_id", score.alias("score"))

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        trusted_ids: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the output of `extract_text_features` and the `doc_id`s of trusted documents.

        The weights are fitted on hash-based samples of trusted and unlabelled rows, each capped at `max_training_rows`.
        The prior is estimated from all rows.
        """
        labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
        examples = store(features.join(labels, "doc_id", "left"), "examples")

        def sample_features(df: DataFrame) -> pa.Array:
            sampled = sample_rows(df, ["doc_id", "features"], max_training_rows, seed)
            return sampled.toArrow().sort_by("draw_no")["features"].combine_chunks()

        if not len(trusted := sample_features(examples.filter("trusted"))):
            return cls(0.5, None)
        samples = _to_feature_matrix(trusted), _to_feature_matrix(
            sample_features(examples)
        )
        prior = estimate_prior(examples, *samples, seed)
        return cls(
            prior, Network.fit(*samples, non_negative_risk_gradients(prior), seed)
        )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Fit a `QualityClassifier` and return each row's `doc_id` and `score` from 0 to 1, based on its full text.

    Identical texts get identical scores, and null text is treated as empty. Rows with a null id are unlabelled,
    duplicate rows are not removed, and other columns are ignored. If no document is trusted, all scores are 0.5.
    """

    def fit_and_score() -> DataFrame:
        ids = broadcast_if_small(store(trusted_ids.select("doc_id"), "trusted"))
        ngram_model = NgramFrequencyModel.of(
            select_texts(docs).join(ids, "doc_id", "left_semi")
        )
        features = store(extract_text_features(docs, ngram_model), "features")
        return QualityClassifier.fit(
            features, trusted_ids, max_training_rows, seed
        ).score(features)

    return materialize_text_job(docs.sparkSession, fit_and_score, "scores")
