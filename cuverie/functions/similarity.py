"""String similarity, defined as 200 × L / (a + b), rounded half to even.

L is the length of the longest common subsequence (LCS) of two texts, and a and b are their lengths. Spark's
``levenshtein`` counts a substitution as one edit instead of two, so it ranks names differently and cannot replace this.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise, product

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LETTER_LANES, _BITS_PER_LETTER = 32, 32
_BIGRAM_LANES, _BITS_PER_BIGRAM = 512, 2

# Up to this many texts, comparing them directly is cheaper than computing bigram signatures.
_SMALL_BATCH_SIZE = 8


def _lcs_bitmask(text: str, char_masks: Mapping[str, int], valid_mask: int) -> int:
    """Return a mask with one set bit per LCS character, using the bit-parallel algorithm of Hyyrö (2004).

    The other text is given as bitmasks: ``valid_mask`` marks all its positions, ``char_masks`` those of each character.
    """
    unmatched = valid_mask
    for character in text:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & valid_mask
    return unmatched ^ valid_mask


def similarity(a: str, b: str) -> int:
    char_masks = {}
    for position, character in enumerate(b):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    return round(
        200
        * _lcs_bitmask(a, char_masks, (1 << len(b)) - 1).bit_count()
        / max(len(a) + len(b), 1)
    )


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


class BatchScorer:
    """Scores one text against many at once by packing their bitmasks into one large integer.

    A guard bit after each text stops carries from propagating into the next one.
    """

    def __init__(self, texts: Sequence[str]):
        self._lengths = np.array([len(text) for text in texts], dtype=np.int64)
        self._starts = np.cumsum(self._lengths + 1) - self._lengths - 1
        codes = np.frombuffer(
            "".join(text + " " for text in texts).encode("utf-32-le"), dtype="<u4"
        )
        valid_mask = np.ones(len(codes), dtype=bool)
        valid_mask[self._starts + self._lengths] = False
        self._used = _pack_bits(valid_mask)
        self._bytes = (len(codes) + 7) // 8
        self._places = {
            chr(code): _pack_bits(valid_mask & (codes == code))
            for code in np.unique(codes).tolist()
        }

    def scores(self, text: str) -> np.ndarray:
        lcs_bytes = _lcs_bitmask(text, self._places, self._used).to_bytes(
            self._bytes, "little"
        )
        bits = np.unpackbits(
            np.frombuffer(lcs_bytes, dtype=np.uint8), bitorder="little"
        )
        lcs_lengths = np.add.reduceat(bits, self._starts, dtype=np.int64)
        return np.rint(
            200 * lcs_lengths / np.maximum(self._lengths + len(text), 1)
        ).astype(np.int16)


class Ranker:
    """Ranks targets by the score of their best candidate, given distinct (target, candidate) pairs."""

    def __init__(self, pairs: Iterable[tuple[str, str]]):
        sorted_pairs = sorted(pairs)
        group_starts = [
            i
            for i, (target, _) in enumerate(sorted_pairs)
            if i == 0 or target != sorted_pairs[i - 1][0]
        ]
        self._targets = [sorted_pairs[i][0] for i in group_starts]
        self._firsts = np.array(group_starts, dtype=np.int64)
        self._scorer = BatchScorer([candidate for _, candidate in sorted_pairs])

    def best(self, text: str | None, k: int) -> list[tuple[str, int]]:
        """Return the top ``k`` (target, score) pairs with a positive score, breaking ties by ascending target."""
        if not text or not self._targets:
            return []
        scores = np.maximum.reduceat(self._scorer.scores(text), self._firsts)
        top_indices = np.argsort(-scores, kind="stable")[:k].tolist()
        return [
            (self._targets[i], int(scores[i])) for i in top_indices if scores[i] > 0
        ]


def max_edit_rate(threshold: int) -> int:
    """Return the most insertions and deletions that the threshold allows per 200 characters of combined length.

    A rounded score of t requires 200 L / (a + b) >= t - 1/2, and the texts differ by a + b - 2 L characters.
    """
    return 201 - 2 * threshold


def _encode_counts(counts: Counter, num_buckets: int, bucket_bits: int) -> int:
    """Encode each count in unary, capped at ``bucket_bits``, in the bucket that its key hashes to."""
    signature = 0
    for key, count in counts.items():
        signature |= ((1 << min(count, bucket_bits)) - 1) << (
            key % num_buckets * bucket_bits
        )
    return signature


def _char_signature(text: str) -> int:
    """Encode character counts. Each bit that differs between two signatures implies at least one edit."""
    return _encode_counts(Counter(map(ord, text)), _LETTER_LANES, _BITS_PER_LETTER)


def _bigram_signature(text: str) -> int:
    """Encode bigram counts, which are far more selective for long texts. Every three differing bits imply an edit."""
    return _encode_counts(
        Counter(ord(a) * 31 + ord(b) for a, b in pairwise(text)),
        _BIGRAM_LANES,
        _BITS_PER_BIGRAM,
    )


def _filter_pairs_by_bigrams(
    left: Sequence[str], right: Sequence[str], max_rate: int
) -> Iterator[tuple[str, str]]:
    """Yield the pairs that pass the bigram filter, comparing each left text with all right texts at once."""

    def to_signature_array(text: str) -> np.ndarray:
        return np.frombuffer(
            _bigram_signature(text).to_bytes(
                _BIGRAM_LANES * _BITS_PER_BIGRAM // 8, "little"
            ),
            np.uint64,
        )

    signatures = np.stack(list(map(to_signature_array, right)))
    lengths = np.array(list(map(len, right)))
    for text in left:
        distances = np.bitwise_count(signatures ^ to_signature_array(text)).sum(axis=1)
        yield from (
            (text, right[i])
            for i in np.flatnonzero(
                200 * distances <= 3 * max_rate * (lengths + len(text))
            )
        )


def find_similar_pairs(
    left: Sequence[str], right: Sequence[str], threshold: int
) -> list[tuple[str, str, int]]:
    """Return (a, b, score) with a < b for each pair of different texts, one per list, that reaches the threshold."""
    max_rate = max_edit_rate(threshold)
    signatures = {text: _char_signature(text) for text in {*left, *right}}
    pairs = (
        _filter_pairs_by_bigrams(left, right, max_rate)
        if min(len(left), len(right)) > _SMALL_BATCH_SIZE
        else product(left, right)
    )
    candidate_pairs = {
        (min(text, other), max(text, other))
        for text, other in pairs
        if 200 * (signatures[text] ^ signatures[other]).bit_count()
        <= max_rate * (len(text) + len(other))
        and text != other
    }
    return [
        (a, b, score)
        for a, b in sorted(candidate_pairs)
        if (score := similarity(a, b)) >= threshold
    ]
