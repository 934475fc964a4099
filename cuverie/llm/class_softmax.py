"""Output layer of the language model: a class-factored softmax over hashed sparse features.

A leaf is predicted by a sequence of 16-way choices, usually three: class, subclass and index within the subclass. Each
level is a maximum-entropy model whose logits are the log priors plus one weight row per feature. The row index is a
hash of the feature and the preceding choices, so the weight table has a fixed size (Mikolov et al., 2011).
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

WIDTH, LEVELS = 16, 3
NUM_LEAVES = WIDTH**LEVELS

_BATCH_TOKENS = 1024
_ONES = np.ones(WIDTH, np.float32)

# Clipping bounds that keep the odds within float32 range, both as exp(logit) and as a product of four feature factors.
_MOST_LOGIT, _MOST_WEIGHT = 40, 12

# Typical fraction of the distance to its optimum that a weight row covers per unit of step size.
_PULL = 0.25


class ClassSoftmax(NamedTuple):
    """Hierarchical softmax. ``features`` is always an array of hashes with shape (feature types, tokens).

    ``nodes`` and ``choices`` hold, per level and leaf, the node on the path to that leaf and the branch taken there.
    """

    log_priors: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray
    choices: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, table_bits: int) -> "ClassSoftmax":
        """Create a zero-weight model whose leaf probabilities are proportional to ``masses`` for any features."""
        nodes_per_level = (
            WIDTH ** np.arange(round(math.log(len(masses), WIDTH)))[:, None]
        )
        leaves = np.arange(len(masses))
        spans = nodes_per_level[::-1]
        nodes = (nodes_per_level - 1) // (WIDTH - 1) + leaves // (spans * WIDTH)
        child_mass = (
            np.concatenate(
                [masses.reshape(-1, WIDTH, span).sum(axis=2) for span in spans.ravel()]
            )
            + 1e-30
        )
        log_priors = np.log(child_mass / child_mass.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            log_priors,
            np.zeros((1 << table_bits, WIDTH), np.float32),
            nodes,
            leaves // spans % WIDTH,
        )

    def working_copy(self) -> "ClassSoftmax":
        return self._replace(weights=_align_to_cache_line(self.weights))

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps features and leaves to log10 probabilities, using a snapshot of the weights.

        The weights are exponentiated once up front, so computing a token's odds only takes multiplications.
        """
        priors = np.exp(self.log_priors.clip(-_MOST_LOGIT))
        factors = _align_to_cache_line(self.weights)
        np.exp(factors.clip(-_MOST_WEIGHT, _MOST_WEIGHT, out=factors), out=factors)

        def log10_probabilities(features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
            result = np.empty(len(leaves))
            for batch in _batch_slices(len(leaves)):
                nodes, targets = self._ways(leaves[batch])
                odds = priors.take(nodes.ravel(), axis=0)
                for rows in self._rows(features[:, batch], nodes):
                    odds *= factors.take(rows, axis=0)
                level_probs = np.divide(
                    odds.take(targets), odds @ _ONES, dtype=np.float64
                )
                result[batch] = level_probs.reshape(nodes.shape).prod(axis=0)
            return np.log10(result, out=result)

        return log10_probabilities

    def learn(
        self, features: np.ndarray, leaves: np.ndarray, visits: np.ndarray, rate: float
    ) -> None:
        """Run one epoch of mini-batch gradient ascent over the shuffled tokens, updating the weights in place.

        ``visits`` accumulates each row's update count, and the row's step size decays with its square root, as in
        AdaGrad. The step size is also capped for rows used by most of a batch (e.g. a text of one repeated word), so
        that the summed update cannot overshoot.
        """
        order = np.random.default_rng(0).permutation(len(leaves))
        features, leaves, batches = (
            features.take(order, axis=1),
            leaves.take(order),
            _batch_slices(len(leaves)),
        )
        paths = self.nodes.take(leaves, axis=1)
        counts = sum(
            np.bincount(self._rows(feature[None], paths)[0], minlength=len(visits))
            for feature in features
        )
        visits += counts
        step_sizes = np.minimum(
            rate / np.sqrt(visits + 16),
            2 * len(batches) / len(features) / np.maximum(counts, 1),
        )
        step_sizes = step_sizes.astype(np.float32)
        scratch = np.empty(len(visits), np.int32)
        for batch in batches:
            nodes, targets = self._ways(leaves[batch])
            rows = self._rows(features[:, batch], nodes)
            gathered = self.weights.take(rows, axis=0)
            logits = self.log_priors.take(nodes.ravel(), axis=0)
            for weights in gathered:
                logits += weights
            gradient = np.exp(
                logits.clip(-_MOST_LOGIT, _MOST_LOGIT, out=logits), out=logits
            )
            gradient *= (-1 / (gradient @ _ONES))[:, None]
            gradient.ravel()[targets] += 1
            deltas = step_sizes.take(rows).repeat(WIDTH).reshape(gathered.shape)
            deltas *= gradient
            _scatter_add(
                self.weights,
                rows.ravel(),
                gathered.reshape(-1, WIDTH),
                deltas.reshape(-1, WIDTH),
                scratch,
            )

    def _ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's path node per level, and the flat indices of the target branches."""
        nodes = self.nodes.take(leaves, axis=1)
        return (
            nodes,
            np.arange(0, WIDTH * nodes.size, WIDTH)
            + self.choices.take(leaves, axis=1).ravel(),
        )

    def _rows(self, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the weight row index for each feature type, level and token."""
        rows = features[:, None] + nodes
        rows &= len(self.weights) - 1
        return rows.reshape(len(features), -1)


def _align_to_cache_line(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row occupies exactly one cache line."""
    buffer = np.empty(weights.size + WIDTH, np.float32)
    aligned = buffer[-buffer.ctypes.data // buffer.itemsize % WIDTH :][
        : weights.size
    ].reshape(weights.shape)
    aligned[:] = weights
    return aligned


def _scatter_add(
    weights: np.ndarray,
    rows: np.ndarray,
    gathered: np.ndarray,
    deltas: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Faster ``np.add.at(weights, rows, deltas)``. Overwrites ``scratch`` and ``gathered``, a copy of ``weights[rows]``.

    Most indices are unique, so whole rows are written back at once. For a duplicate index the last write wins, so only
    its earlier deltas go through ``np.add.at``, viewed as complex numbers to add two weights at a time.
    """
    positions = np.arange(len(rows), dtype=scratch.dtype)
    row_dtype = f"V{weights.strides[0]}"
    gathered += deltas
    weights.view(row_dtype).put(rows, gathered.view(row_dtype))
    scratch.put(rows, positions)
    overwritten = np.flatnonzero(scratch.take(rows) != positions)
    pair_indices = WIDTH // 2 * rows.take(overwritten)[:, None] + np.arange(WIDTH // 2)
    remaining_deltas = deltas.take(overwritten, axis=0).view(np.complex64)
    np.add.at(
        weights.view(np.complex64).ravel(),
        pair_indices.ravel(),
        remaining_deltas.ravel(),
    )


def estimate_convergence(visits: np.ndarray, rate: float) -> np.ndarray:
    """Estimate the fraction of the distance to its optimum that ``learn`` moves a row in ``visits`` updates."""
    return -np.expm1(-_PULL * rate * visits / np.sqrt(visits + 16))


def _batch_slices(num_tokens: int) -> list[slice]:
    return [
        slice(start, start + _BATCH_TOKENS)
        for start in range(0, num_tokens, _BATCH_TOKENS)
    ]
