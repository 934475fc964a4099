"""Helpers for running NumPy code over a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_SUFFIX_BYTES = 3


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, bytes_per_row: int = 64
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each no larger than ``max_bytes`` plus the size of its first text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(bytes_per_row)
    )
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield the ``text`` column of a partition's batches, chunked by ``iter_chunk_slices``."""
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def add_computed_columns(
    df: DataFrame,
    input_col: str,
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``result_ddl`` by applying ``compute`` to each chunk of the texts in ``input_col``.

    Only that column is sent to the Python workers, and nothing is shuffled.
    """
    schema = StructType.fromDDL(result_ddl)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, max_bytes):
                yield pa.StructArray.from_arrays(compute(texts[chunk]), schema.names)

    # Mark the UDF nondeterministic, or the optimizer would re-evaluate it for each filter on its results.
    compute_udf = F.arrow_udf(compute_chunks, schema).asNondeterministic()
    temp_col = "_" * (1 + max(map(len, df.columns)))
    computed = df.withColumn(temp_col, compute_udf(input_col))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``distinct`` in reading order, and ``counts`` gives words per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        counts.to_numpy().astype(np.int64),
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(counts)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(
        np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])[
            offsets
        ]
    )


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts)[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return pd.util.hash_array(
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's last three bytes, a useful feature for out-of-vocabulary words."""
    data, offsets = to_byte_buffer(words)
    suffixes = np.ones(len(words), np.uint64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        long_enough = np.flatnonzero(np.diff(offsets) >= from_end)
        suffixes[long_enough] = (
            suffixes[long_enough] << np.uint64(8)
            | data[offsets[long_enough + 1] - from_end]
        )
    return mix64(suffixes)
