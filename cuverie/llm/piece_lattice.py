"""Segment text into pieces: a suffix array builds the lattice of all matches, and edge relaxation selects a path.

For a unigram model the best path has the highest total score. For a BPE model it is the unique path on which every
pair of adjacent pieces is stable (unchanged by merging), which is equivalent to running BPE on the whole text.

Text is indexed and relaxed in overlapping chunks, with the path state carried between them. An arbitrarily long run
without a word boundary therefore needs only a few bytes of memory per input byte, and chunking does not change the ids.
"""

import math
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cuverie.llm import batches
from cuverie.llm.piece_model import PieceModel

# This byte never occurs in UTF-8, so no piece can span it.
SEPARATOR = 0xFF

_ID_BITS = 22
_MAX_CACHED_PAIRS = 1 << 19
_SPAN_BYTES = 1 << 17

# Up to this offset within a word, relaxation is vectorised across all words. Few words are longer.
_COMMON_DEPTH = 32


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``text`` sorted by at least their first ``depth`` bytes, using prefix doubling."""
    keys = (
        sliding_window_view(np.pad(text, (0, 7)), 8)
        .copy()
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )
    order, sorted_bytes = np.argsort(keys), 8
    while sorted_bytes < depth:
        ranks = np.zeros(len(text) + sorted_bytes, np.int64)
        keys = keys[order]
        ranks[order] = np.cumsum(np.diff(keys, prepend=keys.dtype.type(0)) != 0)
        keys = ranks[: len(text)] << 32 | ranks[sorted_bytes:]
        # Only ties are still out of order, so a stable sort of this order is much faster than sorting from scratch.
        order = order[np.argsort(keys[order], kind="stable")]
        sorted_bytes = 2 * sorted_bytes
    return order


class Segmenter:
    """Segments byte-encoded text into the pieces of a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self.scores = model.scores
        self.byte_ids = np.array(model.byte_ids)
        self.lengths = np.array([len(surface) for surface in model.surfaces])
        self.ids = np.array(sorted(model.text_ids, key=model.surfaces.__getitem__))
        self.width = int(self.lengths.max())
        self.lowest, self.highest = (
            np.array(
                [
                    model.surfaces[piece].ljust(self.width, pad_byte)
                    for piece in self.ids
                ],
                f"S{self.width}",
            )
            for pad_byte in (b"\x00", b"\xff")
        )
        self.stable_pairs = _StablePairCache(model) if model.merges_pairs else None

    def segment(self, text: np.ndarray) -> np.ndarray:
        """Return the piece ids of a non-empty text."""
        last_pieces = np.full(len(text) + 1, -1, np.int32)
        last_pieces[0] = self.byte_ids[SEPARATOR]
        path_scores = np.zeros(len(text) + 1 if self.stable_pairs is None else 0)
        for start in range(0, len(text), _SPAN_BYTES):
            offset = max(start - self.width, 0)
            chunk = text[offset : start + _SPAN_BYTES + self.width]
            edges = self.edges(chunk)
            edge_slice = slice(
                *np.searchsorted(
                    edges[1],
                    [start - offset, start - offset + _SPAN_BYTES],
                    side="right",
                )
            )
            if self.stable_pairs is None:
                self._relax_scores(
                    *(values[edge_slice] for values in edges),
                    last_pieces[offset:],
                    path_scores[offset:],
                )
            else:
                self._relax_pairs(
                    *(values[edge_slice] for values in edges),
                    last_pieces[offset:],
                    _compute_depths(chunk),
                )
        path = array("i")
        position = len(text)
        lengths = self.lengths.tolist()
        backpointers = memoryview(last_pieces)
        while position:
            path.append(piece := backpointers[position])
            position -= lengths[piece]
        return np.frombuffer(path, np.int32)[::-1]

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of each match, sorted by end then start. Uncovered bytes use byte fallback."""
        suffixes = build_suffix_array(text, self.width)
        windows = sliding_window_view(np.pad(text, (0, self.width)), self.width)
        prefixes = windows[suffixes].view(self.lowest.dtype).ravel()
        lower = np.searchsorted(prefixes, self.lowest)
        upper = np.searchsorted(prefixes, self.highest, side="right")
        starts = suffixes[
            lower.repeat(upper - lower) + batches.segment_positions(upper - lower)
        ]
        pieces = self.ids.repeat(upper - lower)

        start_counts, end_counts = (
            np.bincount(positions, minlength=len(text) + 1)
            for positions in (starts, starts + self.lengths[pieces])
        )
        uncovered = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
        starts, pieces = np.concatenate([starts, uncovered]), np.concatenate(
            [pieces, self.byte_ids[text[uncovered]]]
        )
        lengths = self.lengths[pieces]
        keys = np.sort(
            (starts + lengths) << 32 | (self.width - lengths) << _ID_BITS | pieces
        )
        ends, pieces = keys >> 32, keys & (1 << _ID_BITS) - 1
        return ends - self.lengths[pieces], ends, pieces

    def _relax_scores(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        last_pieces: np.ndarray,
        path_scores: np.ndarray,
    ) -> None:
        """Record the last piece and total score of the best path to each end position (Viterbi forward pass)."""
        scores = self.scores
        backpointers = memoryview(last_pieces)
        best_scores = memoryview(path_scores)
        for start, end, piece in zip(*map(memoryview, (starts, ends, pieces))):
            if (total := best_scores[start] + scores[piece]) > best_scores[
                end
            ] or backpointers[end] < 0:
                best_scores[end], backpointers[end] = total, piece

    def _relax_pairs(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        last_pieces: np.ndarray,
        depths: np.ndarray,
    ) -> None:
        """Record the last piece of the path of stable pairs to each end position, trying the longest edges first."""
        stable_pairs = self.stable_pairs
        is_longest = np.diff(ends, prepend=-1, append=-1) != 0
        depths = depths[ends]
        longest = np.flatnonzero(is_longest[:-1] & (depths < _COMMON_DEPTH))
        longest = longest[np.argsort(depths[longest], kind="stable")]
        for candidates in np.split(
            longest, np.flatnonzero(np.diff(depths[longest])) + 1
        ):
            while len(candidates):
                pairs = (
                    last_pieces[starts[candidates]].astype(np.int64) << _ID_BITS
                    | pieces[candidates]
                )
                pairs = pa.array(pairs).dictionary_encode()
                is_stable = np.fromiter(
                    map(stable_pairs.__getitem__, pairs.dictionary.to_numpy().tolist()),
                    bool,
                )[pairs.indices]
                last_pieces[ends[candidates[is_stable]]] = pieces[candidates[is_stable]]
                shorter = candidates[~is_stable] + 1
                candidates = shorter[~is_longest[shorter]]
        backpointers = memoryview(last_pieces)
        is_deep = depths == _COMMON_DEPTH
        for start, end, piece in zip(
            *(memoryview(values[is_deep]) for values in (starts, ends, pieces))
        ):
            if (
                backpointers[end] < 0
                and stable_pairs[backpointers[start] << _ID_BITS | piece]
            ):
                backpointers[end] = piece


def _compute_depths(text: np.ndarray) -> np.ndarray:
    """Return each position's offset from the last separator or the start, capped at ``_COMMON_DEPTH``, end included."""
    positions = np.arange(len(text) + 1)
    offsets = positions - np.maximum.accumulate(
        positions * np.append(True, text == SEPARATOR)
    )
    return np.minimum(offsets, _COMMON_DEPTH).astype(np.int8)


class _StablePairCache(dict):
    """Caches whether running BPE on the characters of two pieces reproduces that pair, keyed by their packed ids."""

    def __init__(self, model: PieceModel):
        self.texts = {piece: model.surfaces[piece].decode() for piece in model.text_ids}
        self.priorities = {
            text: model.scores[piece] for piece, text in self.texts.items()
        }
        self.histories = {}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_stable = self._is_stable(*divmod(pair, 1 << _ID_BITS))
        return is_stable

    def _is_stable(self, left: int, right: int) -> bool:
        """Replay both pieces' merges by priority, leftmost on ties, and check that no cross-boundary merge wins."""
        if right not in self.texts:
            return True
        if not (right_steps := self._history(right)) or left not in self.texts:
            return bool(right_steps)
        left_steps = iter(self._history(left))
        right_steps = iter(right_steps)
        (_, left_symbol, left_priority), (right_symbol, _, right_priority) = next(
            left_steps
        ), next(right_steps)
        while (
            not left_priority
            < self.priorities.get(left_symbol + right_symbol, -math.inf)
            >= right_priority
        ):
            if right_priority > left_priority:
                right_symbol, _, right_priority = next(right_steps)
            elif left_priority > -math.inf:
                _, left_symbol, left_priority = next(left_steps)
            else:
                return True
        return False

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each BPE step over a piece's characters.

        The list is empty if the merges never produce the piece.
        """
        if piece not in self.histories:
            symbols = list(self.texts[piece])
            steps = []
            best_priority = 0.0
            while best_priority > -math.inf:
                priorities = [
                    self.priorities.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                steps.append(
                    (
                        symbols[0],
                        symbols[-1],
                        best_priority := max(priorities, default=-math.inf),
                    )
                )
                if best_priority > -math.inf:
                    index = priorities.index(best_priority)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.histories[piece] = steps if len(symbols) == 1 else []
        return self.histories[piece]
