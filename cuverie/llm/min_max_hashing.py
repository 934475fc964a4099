"""Word shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their Jaccard similarity, and the
same holds for the maximum. Keeping both halves the number of permutations needed for a signature. The estimate is
unbiased and, since the two are negatively correlated, has slightly lower variance than MinHash.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuverie.llm import batches


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of each text's distinct shingles, concatenated. ``sizes`` holds the count per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    def reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-shingle values to one value per set. Empty sets yield 0."""
        result = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(
            values, (self.sizes.cumsum() - self.sizes)[non_empty]
        )
        return result

    def digests(self) -> list[np.ndarray]:
        """Return a 128-bit digest of each set as two 64-bit halves."""
        return [
            self.reduced(np.add, values).view(np.int64)
            for values in (self.hashes, batches.mix64(self.hashes))
        ]

    def signatures(self, permutations: int) -> np.ndarray:
        """Return one row per set with its minimum and maximum under each permutation."""
        high_bits = (self.hashes >> np.uint64(32)).astype(np.uint32)
        extrema = []
        for multiplier in _generate_odd_multipliers(permutations).astype(np.uint32):
            permuted = high_bits * multiplier
            extrema += [
                self.reduced(np.minimum, permuted),
                self.reduced(np.maximum, permuted),
            ]
        return np.column_stack(extrema)

    def buckets(self, bands: int, permutations_per_band: int) -> np.ndarray:
        """Return one row per set with the LSH bucket hash of each signature band."""
        signatures = self.signatures(bands * permutations_per_band)
        weighted = signatures * _generate_odd_multipliers(signatures.shape[1])
        return weighted.reshape(len(self.sizes), bands, -1).sum(axis=2).view(np.int64)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build each text's set of word n-grams of length ``shingle_words``, after ASCII lowercasing.

    A shorter text yields a single shingle if it has at least one word.
    """
    vocabulary, word_ids, word_counts = batches.split_words(pc.ascii_lower(texts))
    # Pad each text with zeros so that no shingle crosses into the next text.
    padded_hashes = np.insert(
        batches.hash_words(vocabulary).take(word_ids),
        np.cumsum(word_counts).repeat(shingle_words),
        0,
    )
    window_count = len(padded_hashes) - shingle_words
    window_sums = sum(
        padded_hashes[offset : offset + window_count] * factor
        for offset, factor in enumerate(_generate_odd_multipliers(shingle_words))
    )
    sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = batches.mix64(
        window_sums[
            batches.counts_to_offsets(word_counts + shingle_words)[:-1].repeat(sizes)
            + batches.segment_positions(sizes)
        ]
    )
    for start, end in pairwise(batches.counts_to_offsets(sizes).tolist()):
        hashes[start:end].sort()
    is_first_occurrence = (hashes != np.roll(hashes, 1)) | (
        batches.segment_positions(sizes) == 0
    )
    return ShingleSets(
        hashes[is_first_occurrence],
        np.bincount(batches.owners(sizes)[is_first_occurrence], minlength=len(sizes)),
    )


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return batches.mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) | np.uint64(1)
