"""Encode documents to SentencePiece token ids and decode them back to text.

The ids match the SentencePiece library, with one exception. The library treats a literal "▁" as a space; here it is
encoded with byte fallback, so every text round-trips losslessly. No piece crosses a word boundary, so each distinct
word in a batch is indexed and segmented only once. No shuffle is required.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.llm import batches
from cuverie.llm.piece_lattice import SEPARATOR, Segmenter
from cuverie.llm.piece_model import PieceModel

_BATCH_BYTES, _INDEX_BYTES = 8 << 20, 1 << 20
_SPACE = ord(" ")


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``verify``, add ``round_trip``, true if decoding restores the text.

    A null text gets null ids and an empty text gets an empty list; both count as 0 tokens. Texts are encoded in full,
    without BOS or EOS tokens, and ties between merges go to the leftmost. Every row is encoded, including duplicates.
    Other columns pass through unless they share a name with an output column.
    """
    codec = Codec(model)

    def encode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        results = [ids, pc.list_value_length(ids).fill_null(0).cast(pa.int64())]
        if verify:
            decoded = pa.concat_arrays(
                [codec.decode(ids[chunk]) for chunk in batches.iter_chunk_slices(texts)]
            )
            results.append(pc.equal(decoded, texts.cast(decoded.type)).fill_null(True))
        return results

    output_schema = (
        "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    )
    return batches.add_computed_columns(
        docs, "text", output_schema, encode, _BATCH_BYTES
    )


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text`` with the decoded ``token_ids``. A null array decodes to null.

    Null, out-of-range and control ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = Codec(model)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids).cast(pa.binary())

    return encoded_docs.withColumn(
        "text",
        F.make_valid_utf8(F.arrow_udf(decode, "binary")("token_ids").cast("string")),
    )


class Codec:
    """Encodes Arrow text arrays to lists of token ids, and decodes those lists to bytes."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
        vocab_bytes = np.frombuffer(
            b"".join(model.surfaces[piece_id] for piece_id in model.text_ids), np.uint8
        )
        self.in_no_piece = np.bincount(vocab_bytes, minlength=256) == 0

    @cached_property
    def segmenter(self) -> Segmenter:
        return Segmenter(self.model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._words(texts)
        id_chunks = [
            self._segmented(words.dictionary[chunk])
            for chunk in batches.iter_chunk_slices(words.dictionary, _INDEX_BYTES, 1)
        ]
        ids_per_word = (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets),
            ids_per_word.values,
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.surfaces) - 1
        data, offsets = batches.to_byte_buffer(
            self.surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        offsets = offsets[
            batches.counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        if self.model.adds_prefix:
            starts = offsets[:-1][np.diff(offsets) > 0]
            prefix_positions = starts[data[starts] == _SPACE]
            data = np.delete(data, prefix_positions)
            offsets = offsets - np.searchsorted(prefix_positions, offsets)
        return pc.if_else(ids.is_valid(), batches.from_bytes(data, offsets), None)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries no piece can cross: before a run of spaces and around out-of-vocabulary bytes.

        Return the dictionary-encoded words and the offset of each text's first word, ending with the total word count.
        """
        data, offsets = batches.to_byte_buffer(texts)
        if self.model.adds_prefix:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + batches.counts_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == _SPACE
        is_oov = self.in_no_piece[data]
        is_boundary[1:-1] = (is_space[1:] > is_space[:-1]) | is_oov[1:] | is_oov[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.from_bytes(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _segmented(self, words: pa.Array) -> pa.ListArray:
        data, offsets = batches.to_byte_buffer(words)
        ids = self.segmenter.segment(np.insert(data, offsets[1:], SEPARATOR))
        separators = np.searchsorted(
            np.cumsum(self.segmenter.lengths[ids]),
            offsets[1:] + np.arange(len(words)) + 1,
        )
        return pa.ListArray.from_arrays(
            np.append(0, separators - np.arange(len(words))), np.delete(ids, separators)
        )
