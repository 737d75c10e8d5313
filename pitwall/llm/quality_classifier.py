"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives. Treating unlabelled web text as negative would teach the model
to reject its high-quality portion. Instead, the negative risk is estimated as the loss on
unlabelled text minus the loss on trusted text weighted by the class prior. This estimate is
unbiased, and constraining it to be non-negative prevents overfitting (Kiryo et al., 2017). The
class prior (the fraction of high-quality text) is estimated first, from how much unlabelled text
scores as high as the top-scoring trusted text (Garg et al., 2021).
"""

import math
import zlib
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from pitwall.llm.batches import Batches, map_batches
from pitwall.llm.corpus import sample_by_hash
from pitwall.llm.text_features import FEATURE_NAMES
from pitwall.sources.scratch import stage, temporary_stages

_HIDDEN_UNITS = 16
_STEPS = 1500
_BATCH_ROWS = 2048
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 2e-4
# Initial class prior for the auxiliary models, which only rank rows to estimate the actual prior.
_DEFAULT_CLASS_PRIOR = 0.7
# Class prior estimation needs rows in both folds.
_MIN_ROWS = 4
# Decimal sums are exact, so they do not depend on partitioning.
_DECIMAL_TYPE = "DECIMAL(18, 12)"


class _Network(NamedTuple):
    """An MLP with one hidden layer, since text can be low quality in several unrelated ways."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "_Network":
        hidden_weights = rng.normal(0, 0.2, (len(FEATURE_NAMES), _HIDDEN_UNITS))
        return cls(
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.inner + self.inner_bias, 0)
        return hidden @ self.outer + self.outer_bias, hidden

    def gradient(
        self,
        inputs: np.ndarray,
        hidden: np.ndarray,
        logit_grads: np.ndarray,
        weight_decay: float,
    ) -> "_Network":
        hidden_grads = np.outer(logit_grads, self.outer) * (hidden > 0)
        return _Network(
            inputs.T @ hidden_grads + weight_decay * self.inner,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden + weight_decay * self.outer,
            logit_grads.sum(keepdims=True),
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``good_share`` is the estimated class prior of the unlabelled text."""

    good_share: float
    centre: np.ndarray
    scale: np.ndarray
    network: _Network

    @classmethod
    @temporary_stages()
    def fit(
        cls,
        trusted_df: DataFrame,
        unlabelled_df: DataFrame,
        max_rows: int = 20_000,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit to at most ``max_rows`` distinct texts from each ``extract_text_features`` result.

        Texts are sampled by hash, so duplicates, ids and partitioning have no effect. Feature
        scaling and the score histograms for ``good_share`` use all distinct texts. If either input
        has fewer than four texts, the model is left untrained and every text scores 0.5.
        """
        feature_dfs = [
            stage(df.select("text_hash", "features").distinct())
            for df in (trusted_df, unlabelled_df)
        ]
        positive, unlabelled = (
            _sample_features(df, max_rows, seed) for df in feature_dfs
        )
        rng = np.random.default_rng(seed)
        if min(len(positive), len(unlabelled)) < _MIN_ROWS:
            return cls(0.5, np.zeros(1), np.ones(1), _Network.untrained(rng))
        mean, std = _compute_feature_moments(feature_dfs[1])
        scale = std + 0.05
        positive = (positive - mean) / scale
        unlabelled = (unlabelled - mean) / scale
        prior = _estimate_class_prior(
            positive, unlabelled, feature_dfs, mean, scale, rng
        )
        # Overestimating the prior admits low-quality text; underestimating it only lowers scores.
        conservative_prior = prior * (1 - 1 / math.sqrt(len(unlabelled)))
        return cls(
            prior, mean, scale, _train(positive, unlabelled, conservative_prior, rng)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the probability that the text is high quality.

        Takes the output of ``extract_text_features`` and returns one row per input row, regardless
        of id. Identical texts get identical scores, null and empty texts are also scored, and empty
        input yields empty output.
        """
        schema = "doc_id long, text_hash long, score double"
        return map_batches(features_df, partial(_score_batches, self), schema)


def _score_batches(model: QualityModel, batches: Batches) -> Batches:
    for batch in batches:
        inputs = (_to_feature_matrix(batch["features"]) - model.centre) / model.scale
        logits, _ = model.network.forward(inputs)
        # Round for determinism: matrix product rounding error depends on a row's batch position.
        scores = pa.array(_sigmoid(logits).round(9))
        yield batch.select(["doc_id", "text_hash"]).append_column("score", scores)


def _compute_feature_moments(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and standard deviation over all rows."""
    sums = (F.sum((col("value") ** power).cast(_DECIMAL_TYPE)) for power in (1, 2))
    totals = (
        features_df.selectExpr("posexplode(features) AS (feature, value)")
        .groupBy("feature")
        .agg(count("*"), *sums)
    )
    _, n, total, sum_squares = np.array(sorted(totals.collect()), float).T
    return total / n, np.sqrt(np.maximum(sum_squares / n - (total / n) ** 2, 0))


def _sample_features(features_df: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    sample_df = sample_by_hash(features_df, xxhash64("text_hash", lit(seed)), max_rows)
    return _to_feature_matrix(sample_df.toArrow()["features"].combine_chunks())


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES)).astype(float)


def _estimate_class_prior(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    feature_dfs: list[DataFrame],
    mean: np.ndarray,
    scale: np.ndarray,
    rng: np.random.Generator,
) -> float:
    """Estimate the class prior from the fractions of unlabelled and trusted rows above a threshold.

    At a score threshold that only high-quality text reaches, their ratio equals the class prior.
    The threshold is chosen to minimise the ratio's upper confidence bound. Rows are split into two
    folds, each scored by a model trained on the other, and a text in both inputs is assigned to the
    same fold in both. The samples train these models and provide the candidate thresholds; the
    counts cover all rows of ``feature_dfs``.
    """
    fold_models = []
    folds = [_assign_folds(inputs) for inputs in (positive, unlabelled)]
    for fold in (0, 1):
        train_sets = [
            inputs[fold_ids == fold]
            for inputs, fold_ids in zip((positive, unlabelled), folds)
        ]
        if not all(map(len, train_sets)):
            return _DEFAULT_CLASS_PRIOR
        fold_models.append(_train(*train_sets, _DEFAULT_CLASS_PRIOR, rng))
    thresholds = np.unique(_out_of_fold_scores(fold_models, positive))
    histograms = [
        _score_histogram(df, mean, scale, fold_models, thresholds) for df in feature_dfs
    ]
    positive_tail, unlabelled_tail = (
        1 - hist.cumsum()[:-1] / hist.sum() for hist in histograms
    )
    margin = sum(math.sqrt(math.log(40) / (2 * hist.sum())) for hist in histograms)
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def _assign_folds(inputs: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(row) % 2 for row in inputs])


def _out_of_fold_scores(fold_models: list[_Network], inputs: np.ndarray) -> np.ndarray:
    """Return out-of-fold logits, rounded so that they do not depend on row position."""
    return np.where(
        _assign_folds(inputs), *(network.forward(inputs)[0] for network in fold_models)
    ).round(6)


def _score_histogram(
    features_df: DataFrame,
    mean: np.ndarray,
    scale: np.ndarray,
    fold_models: list[_Network],
    thresholds: np.ndarray,
) -> np.ndarray:
    """Count rows per score bin, where bin ``i`` meets exactly ``i`` ascending ``thresholds``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(thresholds) + 1, np.int64)
        for batch in batches:
            scores = _out_of_fold_scores(
                fold_models, (_to_feature_matrix(batch["features"]) - mean) / scale
            )
            counts += np.bincount(
                np.searchsorted(thresholds, scores, "right"), minlength=len(counts)
            )
        yield pa.record_batch(
            {"reached": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        features_df.select("features"), count_partition, "reached long, n long"
    )
    totals = partial_counts.groupBy("reached").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["reached"].to_numpy(), totals["n"].to_numpy(), len(thresholds) + 1
    )


def _train(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rng: np.random.Generator
) -> _Network:
    """Minimise the non-negative PU risk with Adam (Kingma and Ba, 2015) and learning rate decay."""
    network = _Network.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    # Smaller training sets need stronger regularization.
    weight_decay = _WEIGHT_DECAY + 0.3 / len(positive)
    for step in range(1, _STEPS + 1):
        positive_batch, unlabelled_batch = (
            (
                data
                if len(data) <= _BATCH_ROWS
                else data[rng.integers(len(data), size=_BATCH_ROWS)]
            )
            for data in (positive, unlabelled)
        )
        inputs = np.concatenate([positive_batch, unlabelled_batch])
        logits, hidden = network.forward(inputs)
        logit_grads = _risk_gradients(*np.split(logits, [len(positive_batch)]), prior)
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = network.gradient(inputs, hidden, logit_grads, weight_decay)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the logistic PU risk for each positive and unlabelled logit.

    If the estimated negative risk is below zero, the gradient step only increases that term.
    """
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    )
    grads = np.concatenate(
        [
            -prior * _sigmoid(positive) / len(positive),
            _sigmoid(unlabelled) / len(unlabelled),
        ]
    )
    if negative_risk < 0:
        return -grads
    grads[: len(positive)] -= prior * _sigmoid(-positive) / len(positive)
    return grads


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
