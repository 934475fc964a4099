"""Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) by byte offset.

Neither tokenizer lets a token span the end of a word and the following space. Texts are therefore split there, and each
distinct word in a batch is encoded and aligned only once. The ids are identical to those from encoding the full texts.
"""

import json
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from cuverie.functions.text import WHITE_SPACE
from cuverie.llm import batches
from cuverie.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    load_piece_model,
    get_tokenizer_path,
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"

_SPACE = ord(" ")
_LINE_BYTES, _LONG_LINE_BYTES = 1 << 10, 1 << 14

# Longer lines are encoded in overlapping windows. Each window's first tokens must match those of the previous overlap.
_WINDOW_BYTES = 1 << 15
_OVERLAP_TOKENS = 64
_SEAM_TOKENS = 16

# Appended to a SentencePiece model, this protocol buffer field sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:], "big")
    for space in WHITE_SPACE
    if not space.isascii()
]


class Alignment(NamedTuple):
    """Token alignment for a batch of texts, with lists of A ids, B ids and link structs for each distinct word.

    A link holds the two ids that end an aligned span, plus the span's size as ``n_a``, ``n_b`` and ``n_bytes``.
    ``uses`` holds the word indices of each text, and is empty for a text that either tokenizer fails to round-trip.
    """

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    links: pa.ListArray
    uses: pa.ListArray

    def per_text(self, per_word: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists into one list per text."""
        gathered = per_word.take(self.uses.values)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.uses.offsets), gathered.values
        )

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a per-word integer over the words of each text."""
        return batches.segment_sums(
            per_word[self.uses.values.to_numpy()], self.uses.offsets.to_numpy()
        )


class TokenizerPair:
    """Two tokenizers loaded from local files, by default from the TOKENIZER_DIR directory.

    File contents are kept in memory, so executors don't need the files. Special-token strings are treated as plain text.
    """

    def __init__(self, a_path: str | None = None, b_path: str | None = None):
        a_path = a_path or get_tokenizer_path(BYTE_LEVEL_FILE)
        b_path = b_path or get_tokenizer_path(DEFAULT_MODEL_FILE)
        self._a_file = Path(a_path).read_text(encoding="utf-8")
        self._b_file = Path(b_path).read_bytes()
        a_config = json.loads(self._a_file)
        b_model = load_piece_model(b_path)
        if not b_model.adds_prefix:
            raise ValueError(f"{b_path} puts no space before a text")
        self.surfaces = _decode_byte_level_vocab(a_config, a_path), b_model.surfaces
        self._lengths = [
            np.array(list(map(len, surfaces))) for surfaces in self.surfaces
        ]
        self._ids_are_ranks = _ids_are_ranks(a_config["model"])
        self._b_merges_pairs = b_model.merges_pairs

    def align(self, texts: pa.Array) -> Alignment:
        """Encode each non-null, non-empty text with a leading space, and link tokens that end at the same byte."""
        words, text_offsets = _split_words(texts)
        ids, is_lossless = self._encoded(words.dictionary)
        a_ends, b_ends = (
            np.cumsum(lengths[token_ids])
            for lengths, token_ids in zip(self._lengths, ids)
        )
        word_offsets = batches.counts_to_offsets(
            np.diff(batches.to_byte_buffer(words.dictionary)[1]) * is_lossless
        )

        b_index_by_end = np.full(word_offsets[-1] + 1, -1, np.int32)
        b_index_by_end[b_ends] = np.arange(len(b_ends))
        a_indices = np.flatnonzero(b_index_by_end[a_ends] >= 0)
        link_ends = a_ends[a_indices]
        b_indices = b_index_by_end[link_ends]
        fields = {
            "a_id": ids[0][a_indices],
            "b_id": ids[1][b_indices],
            "n_a": np.diff(a_indices, prepend=-1),
        }
        fields |= {
            "n_b": np.diff(b_indices, prepend=-1),
            "n_bytes": np.diff(link_ends, prepend=0),
        }
        links = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in fields.values()], list(fields)
        )

        def group_by_word(
            values: np.ndarray | pa.Array, value_ends: np.ndarray
        ) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.searchsorted(value_ends, word_offsets, side="right"), values
            )

        word_indices = words.indices.to_numpy()
        word_counts = np.diff(text_offsets)
        round_trips = (
            batches.segment_sums(~is_lossless[word_indices], text_offsets) == 0
        )
        text_words = pa.ListArray.from_arrays(
            batches.counts_to_offsets(word_counts * round_trips),
            word_indices[round_trips.repeat(word_counts)],
        )
        return Alignment(
            group_by_word(ids[0], a_ends),
            group_by_word(ids[1], b_ends),
            group_by_word(links, link_ends),
            text_words,
        )

    def _encoded(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each tokenizer's concatenated ids for the words that round-trip in both, and a mask of those words.

        Words are batched into lines for encoding. A line ends early after a word with trailing whitespace.
        """
        data, offsets = batches.to_byte_buffer(words)
        is_line_end = ~_is_word_end(data, offsets[1:]) | (
            np.diff(offsets // _LINE_BYTES) > 0
        )
        is_line_end[-1:] = True
        raw, is_lossless, encoded_lines, start = (
            data.tobytes(),
            np.ones(len(words), bool),
            [],
            0,
        )
        for stop in (np.flatnonzero(is_line_end) + 1).tolist():
            if ids := self._encoded_line(raw[offsets[start] : offsets[stop]]):
                encoded_lines.append(ids)
            else:
                encoded_words = [
                    self._encoded_line(raw[offsets[i] : offsets[i + 1]])
                    for i in range(start, stop)
                ]
                is_lossless[start:stop] = list(map(bool, encoded_words))
                encoded_lines.extend(filter(None, encoded_words))
            start = stop
        return [
            np.fromiter(
                chain.from_iterable(ids[side] for ids in encoded_lines), np.int32
            )
            for side in (0, 1)
        ], is_lossless

    def _encoded_line(self, line: bytes) -> tuple[Sequence[int], Sequence[int]] | None:
        if len(line) > _WINDOW_BYTES and self._b_merges_pairs:
            encoders = self._a_ids, self._b_midway.encode
            if all(
                ids := tuple(
                    _encode_in_windows(line, *args)
                    for args in zip(encoders, self.surfaces)
                )
            ):
                return ids
        text = line.decode(errors="replace")
        # Rank-based merging with tiktoken gives the same ids several times faster, but fails on very long runs.
        if self._ids_are_ranks and len(line) < _LONG_LINE_BYTES:
            a_ids = self._a_by_rank.encode_ordinary(text)
        else:
            a_ids = self._a_ids(text)
        # B adds the leading space itself, unless its input is empty.
        ids = a_ids, self._b.encode(text[1:]) or [self._b.piece_to_id("▁")]
        decoded_lines = (
            b"".join(map(surfaces.__getitem__, token_ids))
            for surfaces, token_ids in zip(self.surfaces, ids)
        )
        return ids if all(decoded == line for decoded in decoded_lines) else None

    def _a_ids(self, text: str) -> list[int]:
        return self._a.encode(text, add_special_tokens=False).ids

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _a_by_rank(self) -> Encoding:
        ranks = {
            surface: token_id
            for token_id, surface in enumerate(self.surfaces[0])
            if surface
        }
        return Encoding(
            "a", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_file)

    @cached_property
    def _b_midway(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_file + _NO_DUMMY_PREFIX)

    def __getstate__(self) -> dict:
        # Pickling a tokenizer loses encode_special_tokens, so each process builds its own.
        cached_attrs = "_a", "_a_by_rank", "_b", "_b_midway"
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }


def _encode_in_windows(
    line: bytes, encode: Callable[[str], list[int]], surfaces: list[bytes]
) -> array | None:
    """Encode a line in overlapping windows, since a single pass needs hundreds of bytes of memory per input byte.

    A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair. Two windows
    can therefore be joined when the second starts with the tokens that the first has at that position. On a mismatch,
    encoding restarts with a larger window. Return None if the tokens don't decode back to the line.
    """
    all_ids = array("i")
    start = 0
    expected_prefix = []
    window_size = _WINDOW_BYTES
    while True:
        ids = encode(text := line[start : start + window_size].decode(errors="ignore"))
        token_bytes, is_last = [
            surfaces[token_id] for token_id in ids
        ], start + window_size >= len(line)
        if (
            b"".join(token_bytes)
            != line[start : None if is_last else start + len(text.encode())]
        ):
            return None
        prefix_matches = ids[: len(expected_prefix)] == expected_prefix
        if prefix_matches and is_last:
            return all_ids + array("i", ids)
        char_boundaries = (
            i
            for i in range(len(ids) - _OVERLAP_TOKENS, 0, -1)
            if token_bytes[i][0] >> 6 != 0b10
        )
        if prefix_matches and (split := next(char_boundaries, 0)):
            all_ids.extend(ids[:split])
            start = start + sum(map(len, token_bytes[:split]))
            expected_prefix = ids[split : split + _SEAM_TOKENS]
        else:
            all_ids = array("i")
            start = 0
            expected_prefix = []
            window_size = 4 * window_size


def _ids_are_ranks(model: dict) -> bool:
    """Return whether the ids of merged tokens strictly increase in merge order."""
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return bool((np.diff(merged_ids) > 0).all())


def _decode_byte_level_vocab(config: dict, path: str) -> list[bytes]:
    """Return token bytes by id. Printable Latin-1 characters map to their own byte, and U+0100 onward to the rest."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    bytes_by_id = {
        added_token["id"]: added_token["content"].encode()
        for added_token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        bytes_by_id[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words with their leading spaces, and each text's first-word offset followed by the total word count."""
    data, offsets = batches.to_byte_buffer(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], _SPACE)
    offsets = offsets + batches.counts_to_offsets(non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data == _SPACE)
    is_boundary[space_positions], is_boundary[offsets] = (
        _is_word_end(data, space_positions),
        True,
    )
    boundaries = np.flatnonzero(is_boundary)
    return batches.from_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _is_word_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is definitely not whitespace."""
    last_bytes = data[positions - 1]
    is_end = last_bytes > _SPACE
    multibyte = np.flatnonzero(last_bytes > 0x7F)
    is_end[multibyte] = ~np.isin(
        data[positions[multibyte] - 2].astype(np.int32) << 8 | last_bytes[multibyte],
        _WHITESPACE_SUFFIXES,
    )
    return is_end
