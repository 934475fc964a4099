"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), pooled into one embedding per text.

Each word has a sparse index vector of random signs, derived from hashes of the word, its suffix and its character
classes. Its context vector is the sum of the index vectors of adjacent words across the corpus. Case and punctuation
are preserved because they are strong quality signals. Context vectors are stored in a fixed-size table using the
hashing trick, so rare words share rows.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuverie.llm import batches
from cuverie.llm.array_sums import sum_arrays

DIMENSIONS = 64
POOLED_SIZE = 3 * DIMENSIONS + 3

_WORD_BATCH_SIZE = 2048

# One bit per character class: lowercase or non-ASCII, uppercase, digit, sentence punctuation, and other.
_CHAR_CLASS_PATTERN = re.compile(
    rb"([a-z\x80-\xff])|([A-Z])|([0-9])|([.,;:'()-])|(.)", re.DOTALL
)
_CHAR_CLASS_BITS = np.array(
    [
        1 << (match.lastindex - 1)
        for match in _CHAR_CLASS_PATTERN.finditer(bytes(range(256)))
    ]
)


def learn_context_vectors(docs: DataFrame, table_bits: int = 16) -> np.ndarray:
    """Build the context vector table, remove the common direction and L2-normalize each row. Zero rows stay zero."""
    shape = (1 << table_bits, DIMENSIONS)

    def accumulate(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(shape, np.int64)
        for texts in batches.iter_text_chunks(record_batches):
            vocab, word_ids, word_counts = batches.split_words(texts)
            buckets, dims, signs = _index(vocab, len(table))
            non_first_positions = np.flatnonzero(batches.segment_positions(word_counts))
            prev_ids = word_ids[non_first_positions - 1]
            next_ids = word_ids[non_first_positions]
            for target_ids, context_ids in ((prev_ids, next_ids), (next_ids, prev_ids)):
                flat_indices = DIMENSIONS * buckets.take(target_ids)[
                    :, None
                ] + dims.take(context_ids, axis=0)
                np.add.at(
                    table.ravel(),
                    flat_indices.ravel(),
                    signs.take(context_ids, axis=0).ravel(),
                )
        return table

    table = sum_arrays(docs.select("text"), accumulate, shape).astype(np.float64)
    common_direction = _l2_normalize(table.sum(axis=0))
    return _l2_normalize(
        table - np.outer(table @ common_direction, common_direction)
    ).astype(np.float32)


def pool_embeddings(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return one pooled feature vector per text, or all zeros for a text with no words.

    The features are the means of the index vectors, context vectors and squared context vectors, the mean dot product
    of adjacent words' index vectors, the norm of the mean index vector, and log1p of the word count.
    """
    vocab, word_ids, word_counts = batches.split_words(texts)
    buckets, dims, signs = _index(vocab, len(context_vectors))
    index_vectors = np.zeros((len(vocab) + 1, DIMENSIONS), np.int8)
    for dim, sign in zip(dims.T, signs.T):
        index_vectors[np.arange(len(vocab)), dim] += sign
    # The last row is zero padding, used as the predecessor of each text's first word.
    prev_ids = np.where(
        batches.segment_positions(word_counts), np.roll(word_ids, 1), len(vocab)
    )
    text_ids = batches.owners(word_counts)

    sums = np.zeros((len(texts), POOLED_SIZE - 2))
    for start in range(0, len(word_ids), _WORD_BATCH_SIZE):
        chunk = slice(start, start + _WORD_BATCH_SIZE)
        index, prev_index = (
            index_vectors.take(ids[chunk], axis=0).astype(np.float32)
            for ids in (word_ids, prev_ids)
        )
        context, similarity = (
            context_vectors.take(buckets[word_ids[chunk]], axis=0),
            np.einsum("ij,ij->i", index, prev_index)[:, None],
        )
        rows = np.unique(text_ids[chunk])
        membership = (rows[:, None] == text_ids[chunk]).astype(np.float32)
        sums[rows] += np.hstack(
            [membership @ values for values in (index, context, context**2, similarity)]
        )
    means = sums / np.maximum(word_counts, 1)[:, None]
    return np.column_stack(
        [means, np.linalg.norm(means[:, :DIMENSIONS], axis=1), np.log1p(word_counts)]
    ).astype(np.float32)


def compute_feature_scales(pooled: np.ndarray) -> np.ndarray:
    """Return the per-column divisors for scaling pooled features.

    The columns of each mean vector share a divisor to preserve its geometry, and together weigh as four scalar features.
    """
    vector_variances, scalar_variances = np.split(pooled.var(axis=0), [3 * DIMENSIONS])
    block_variances = vector_variances.reshape(3, DIMENSIONS).sum(axis=1) / 4
    return (
        np.sqrt(np.concatenate([block_variances.repeat(DIMENSIONS), scalar_variances]))
        + 1e-3
    )


def _index(
    words: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash bucket in the table, and the six dimensions and signs of its sparse index vector."""
    data, offsets = batches.to_byte_buffer(words)
    char_class_hashes = batches.mix64(
        np.bitwise_or.reduceat(_CHAR_CLASS_BITS.take(data), offsets[:-1]).view(
            np.uint64
        )
    )
    hashes = np.column_stack(
        [batches.hash_words(words), batches.hash_suffixes(words), char_class_hashes]
    ).view(np.int64)
    random_bits = np.hstack([hashes >> 40, hashes >> 50])
    return (
        hashes[:, 0] % num_buckets,
        (random_bits >> 1) % DIMENSIONS,
        2 * (random_bits & 1) - 1,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-3)
