"""Score document quality with a two-layer network over pooled random-indexing word vectors.

The word vectors are learned from all texts, and the network is trained on a bounded sample of labelled rows. A fifth
of that sample is held out to calibrate the logits by temperature scaling (Guo et al., 2017).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import to_columns, named
from cuverie.llm import adam, batches
from cuverie.llm.random_indexing import (
    POOLED_SIZE,
    learn_context_vectors,
    pool_embeddings,
    compute_feature_scales,
)
from cuverie.workspace import materialize_with_count

_ROWS_PER_STEP = 128
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.1, 100, 301)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training and calibration use at most ``sample_rows`` labelled rows, sampled by id hash."""

    sample_rows: int = 20_000
    hidden: int = 64
    steps: int = 1000
    weight_decay: float = 0.003
    seed: int = 0


class Network(NamedTuple):
    """An MLP with one ReLU hidden layer and a single output logit."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.inner + self.inner_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.outer + self.outer_bias

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, weight_decay: float
    ) -> "Network":
        """Return the gradients of the mean cross-entropy plus ``weight_decay`` times half the squared weights."""
        hidden = self.hidden(inputs)
        logit_grad = (_sigmoid(hidden @ self.outer + self.outer_bias) - targets) / len(
            targets
        )
        hidden_grad = np.outer(logit_grad, self.outer) * (hidden > 0)
        inner_grad = inputs.T @ hidden_grad + weight_decay * self.inner
        outer_grad = logit_grad @ hidden + weight_decay * self.outer
        return Network(
            inner_grad,
            hidden_grad.sum(axis=0),
            outer_grad,
            logit_grad.sum(keepdims=True),
        )


class QualityClassifier(NamedTuple):
    """A trained classifier. ``centre`` and ``spread`` are the mean and scale used to standardise the pooled vectors."""

    context_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        inputs = (
            pool_embeddings(texts, self.context_vectors) - self.centre
        ) / self.spread
        return _sigmoid(self.network.logits(inputs) / self.temperature)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` and train a classifier on those with ``labels`` (doc_id, quality 0 or 1).

    Null labels and labels with no matching document are ignored, and multiple labels for one id are averaged. Unless
    both classes are present, the model predicts a constant: the smoothed positive rate, or 0.5 if there are no labels.
    """
    context_vectors = learn_context_vectors(docs)
    pooled, targets = _sample_training_data(docs, labels, context_vectors, config)
    if not (targets > 0).any() or not (targets < 1).any():
        log_odds = np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)])
        constant_network = Network(
            np.zeros((POOLED_SIZE, 1)), np.zeros(1), np.zeros(1), log_odds
        )
        return QualityClassifier(
            context_vectors,
            np.zeros(POOLED_SIZE),
            np.ones(POOLED_SIZE),
            constant_network,
            1.0,
        )
    mean = pooled.mean(axis=0)
    scale = compute_feature_scales(pooled)
    inputs = (pooled - mean) / scale
    is_holdout = np.zeros(len(targets), bool)
    for class_mask in (targets < 0.5, targets >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[
                _CALIBRATION_INTERVAL - 1 :: _CALIBRATION_INTERVAL
            ]
        ] = True
    network = fit_network(inputs[~is_holdout], targets[~is_holdout], config)
    temperature = fit_temperature(
        network.logits(inputs[is_holdout]), targets[is_holdout]
    )
    return QualityClassifier(context_vectors, mean, scale, network, temperature)


def score_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold`` and else 0.

    Only ``text`` is read, without truncation. Null, empty and blank texts get the same score. Rows are scored
    independently, including duplicates. Other columns pass through unless an output column has the same name.
    """
    scored = batches.add_computed_columns(
        docs, "text", "score double", lambda texts: [model.probabilities(texts)]
    )
    return scored.withColumns(to_columns(predicted=f"int(score >= {threshold}D)"))


def fit_network(
    inputs: np.ndarray, targets: np.ndarray, config: TrainingConfig
) -> Network:
    rng = np.random.default_rng(config.seed)
    input_size = inputs.shape[1]
    hidden_size = config.hidden
    inner_weights = rng.normal(0, input_size**-0.5, (input_size, hidden_size))
    outer_weights = rng.normal(0, hidden_size**-0.5, hidden_size)
    network = Network(inner_weights, np.zeros(hidden_size), outer_weights, np.zeros(1))

    def compute_batch_gradients() -> Network:
        batch_indices = rng.integers(len(targets), size=_ROWS_PER_STEP)
        return network.gradients(
            inputs[batch_indices], targets[batch_indices], config.weight_decay
        )

    adam.minimise(network, compute_batch_gradients, config.steps, rate=0.005)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits, or 1 for empty input.

    Targets are smoothed with one pseudo-count per class, so a perfectly separated sample doesn't cause overconfidence.
    """
    if not len(targets):
        return 1.0
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()
        ]
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    context_vectors: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pooled vectors and targets of the training sample. Sampling uses only ids, so no text is shuffled."""
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    targets = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(target="avg(quality)"))
    )
    labelled, labelled_count = materialize_with_count(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample before the limit so that each task doesn't emit a full sample's worth of rows.
    sampled_labels = (
        labelled.where(F.pmod(id_hash, max(labelled_count, 1)) < config.sample_rows)
        .orderBy(id_hash)
        .limit(config.sample_rows)
    )

    def embed_batch(texts: pa.Array) -> list:
        return [batches.to_list_array(pool_embeddings(texts, context_vectors))]

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sampled_docs = batches.add_computed_columns(
        sampled_docs, "text", "pooled array<float>", embed_batch
    ).drop("text")
    # Documents may have duplicate ids, so apply the limit again after the join.
    sample = sampled_docs.orderBy(id_hash, "pooled").limit(config.sample_rows).toArrow()
    return (
        sample["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, POOLED_SIZE),
        sample["target"].to_numpy(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
