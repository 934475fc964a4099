"""Top-k string similarity search that uses upper bounds to prune candidate pairs.

No character occurs more often in a common subsequence than in either text. The character counts of two texts therefore
give an upper bound on their ``similarity``, and one matrix product computes it for a whole batch of pairs. Pairs are
then scored in descending order of their bound, and the scores found raise the pruning threshold for the rest.
"""

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from cuverie.functions.similarity import BatchScorer

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number of buckets that characters are hashed into, and the maximum count compared per bucket.
_LANES, _DEPTH = 32, 5
_WORD_BITS = 64
_MAX_CELLS_PER_BATCH = 1 << 21

# Each pass scores the pairs whose upper bound is within this margin of the text's highest bound.
_SCORE_MARGINS = (0, 4, 10, 18, 30, 100)


class Ranking(NamedTuple):
    """Per-text results: the ``choices`` (target, score) and the counts of candidates ``tied`` for best and ``scored``."""

    choices: pa.ListArray
    tied: np.ndarray
    scored: np.ndarray


class BoundedRanker:
    """Ranks targets by the score of their best candidate, given distinct (target, candidate) pairs."""

    def __init__(self, pairs: Iterable[tuple[str, str]]):
        sorted_pairs = sorted(pairs)
        targets = pa.array(
            [target for target, _ in sorted_pairs], pa.string()
        ).dictionary_encode()
        self._targets = targets.dictionary
        self._target_of = targets.indices.to_numpy()
        self._candidates = _Letters([candidate for _, candidate in sorted_pairs])

    def search(
        self, texts: Sequence[str], k: int = 1, thresholds: np.ndarray | None = None
    ) -> Ranking:
        """Return each text's top ``k`` targets with a positive score, breaking ties by ascending target.

        With ``thresholds``, pairs whose upper bound is below their text's threshold are pruned, so only choices that
        reach the threshold are guaranteed to be the best ones. Any other choices still have their actual scores.
        """
        thresholds = (
            np.ones(len(texts), np.int8)
            if thresholds is None
            else np.maximum(thresholds, 1).astype(np.int8)
        )
        batch_size = max(
            1, min(_MAX_CELLS_PER_BATCH // max(1, len(self._target_of)), 2048)
        )
        batches = [
            slice(start, start + batch_size)
            for start in range(0, max(1, len(texts)), batch_size)
        ]
        choices, tied, scored = zip(
            *(
                self._search(_Letters(texts[batch]), k, thresholds[batch])
                for batch in batches
            )
        )
        return Ranking(
            pa.concat_arrays(choices), np.concatenate(tied), np.concatenate(scored)
        )

    def _search(self, texts: "_Letters", k: int, thresholds: np.ndarray) -> Ranking:
        bounds = texts.bounds(self._candidates)
        size = len(thresholds)
        max_bounds = bounds.max(axis=1, initial=0)
        scored = np.zeros(size, np.int64)
        matches = np.zeros((3, 0), np.int64)
        for margin in _SCORE_MARGINS:
            rows, columns = np.nonzero(
                bounds >= np.maximum(thresholds, max_bounds - margin)[:, None]
            )
            bounds[rows, columns] = 0
            scored += np.bincount(rows, minlength=size)
            matches = np.hstack(
                [
                    matches,
                    [
                        rows,
                        self._target_of[columns],
                        texts.scores(rows, self._candidates, columns),
                    ],
                ]
            )
            top_matches, ranks = _top_k_targets(matches[:, matches[2] > 0], k)
            kth_scores = np.zeros(size, np.int8)
            kth_matches = top_matches[:, ranks == k - 1]
            kth_scores[kth_matches[0]] = kth_matches[2]
            thresholds = np.maximum(thresholds, kth_scores)
            matches = matches[:, matches[2] >= kth_scores[matches[0]]]
        best_scores = np.full(size, -1)
        best_scores[top_matches[0, ranks == 0]] = top_matches[2, ranks == 0]
        field_arrays = [
            self._targets.take(top_matches[1]),
            top_matches[2].astype(np.int32),
        ]
        choices = pa.StructArray.from_arrays(field_arrays, ["target", "score"])
        choices = pa.ListArray.from_arrays(
            np.searchsorted(top_matches[0], np.arange(size + 1)), choices
        )
        return Ranking(
            choices,
            np.bincount(
                matches[0, matches[2] == best_scores[matches[0]]], minlength=size
            ),
            scored,
        )


def box_upper_bounds(
    counts: np.ndarray, min_counts: np.ndarray, max_counts: np.ndarray
) -> np.ndarray:
    """For each text and bounding box, return an upper bound on its score against any text with counts in that box.

    Each row of counts holds a text's length followed by its counts per character class, which sum to that length.
    """
    query = counts[:, None]
    max_common = np.minimum(
        np.minimum(query[..., 1:], max_counts[:, 1:]).sum(axis=2), max_counts[:, 0]
    )
    min_length = np.maximum(
        max_common + np.maximum(min_counts[:, 1:] - query[..., 1:], 0).sum(axis=2),
        min_counts[:, 0],
    )
    return _score_upper_bound(max_common, query[..., 0] + min_length)


class _Letters:
    """A batch of texts, stored as their leading code points and their unary-encoded character counts."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.lengths = np.array([len(text) for text in texts], np.int64)
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        rows = np.arange(len(texts)).repeat(self.lengths)
        positions = (
            np.arange(len(codes)) - (np.cumsum(self.lengths) - self.lengths)[rows]
        )
        self.codes = np.full((_WORD_BITS, len(texts)), -1, np.int32)
        in_prefix = positions < _WORD_BITS
        self.codes[positions[in_prefix], rows[in_prefix]] = codes[in_prefix]
        self.alphabet, symbols = np.unique(self.codes, return_inverse=True)
        self.symbols = symbols.reshape(self.codes.shape)

        counts = np.bincount(
            rows * _LANES + codes % _LANES, minlength=len(texts) * _LANES
        ).reshape(-1, _LANES, 1)
        self.ones = (
            (counts > np.arange(_DEPTH)).reshape(-1, _LANES * _DEPTH).astype(np.float32)
        )
        self.uncounted = self.lengths.astype(np.float32) - self.ones.sum(axis=1)

    def bounds(self, other: "_Letters") -> np.ndarray:
        max_common = self.ones @ other.ones.T
        overflow_rows = np.flatnonzero(self.uncounted)
        max_common[overflow_rows] += np.minimum(
            self.uncounted[overflow_rows, None], other.uncounted
        )
        return _score_upper_bound(
            max_common,
            self.lengths.astype(np.float32)[:, None] + other.lengths.astype(np.float32),
        )

    def scores(
        self, rows: np.ndarray, other: "_Letters", columns: np.ndarray
    ) -> np.ndarray:
        """Score each (row, column) pair. Pairs that fit in a machine word are scored in one vectorized pass."""
        scores = np.zeros(len(rows), np.int64)
        total_lengths = self.lengths[rows] + other.lengths[columns]
        is_short = np.maximum(self.lengths[rows], other.lengths[columns]) <= _WORD_BITS
        if is_short.any():
            scores[is_short] = np.rint(
                200
                * self._common(rows[is_short], other, columns[is_short])
                / total_lengths[is_short]
            )
        for row in np.unique(rows[~is_short]):
            indices = np.flatnonzero(~is_short & (rows == row))
            scores[indices] = BatchScorer(
                [other.texts[column] for column in columns[indices]]
            ).scores(self.texts[row])
        return scores

    def _common(
        self, rows: np.ndarray, other: "_Letters", columns: np.ndarray
    ) -> np.ndarray:
        """Compute longest common subsequence lengths with the bit-parallel algorithm of Hyyrö (2004)."""
        width = len(self.alphabet) + 1
        positions, text_indices = np.nonzero(self.codes >= 0)
        masks = np.zeros(len(self.lengths) * width, np.uint64)
        np.add.at(
            masks,
            text_indices * width + self.symbols[positions, text_indices],
            np.uint64(1) << positions.astype(np.uint64),
        )
        in_alphabet = np.isin(other.alphabet, self.alphabet)
        symbol_map = np.where(
            in_alphabet, self.alphabet.searchsorted(other.alphabet), width - 1
        )
        unmatched = np.full(len(rows), ~np.uint64(0))
        offsets = rows * width
        for symbols in other.symbols[: other.lengths[columns].max()]:
            matches = unmatched & masks[offsets + symbol_map[symbols[columns]]]
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(~unmatched).astype(np.int64)


def _score_upper_bound(
    common_counts: np.ndarray, total_lengths: np.ndarray
) -> np.ndarray:
    """Bound the score for a number of common characters, allowing for rounding ties and floating-point error."""
    return (200 * common_counts / np.maximum(total_lengths, 1) + 0.501).astype(np.int8)


def _top_k_targets(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """From (text, target, score) columns, return each text's top ``k`` distinct targets and their zero-based ranks."""
    matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    matches = matches[
        :, np.sort(np.unique(matches[0] << 32 | matches[1], return_index=True)[1])
    ]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    return matches[:, ranks < k], ranks[ranks < k]
