import os
import struct
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cuverie.llm import piece_lattice, queries
from cuverie.llm.piece_lattice import build_suffix_array
from cuverie.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from cuverie.llm.tokenization import Codec, decode_documents, encode_documents
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "\0",
    *"the ing a aaaa -- ==== é 日本 🙂 <s>".split(),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec():
    return Codec(load_piece_model())


def encode_protobuf_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"a" * 9, b"\xff"]), min_size=1, max_size=30
    ).map(b"".join)
)
def test_suffix_array_is_sorted_to_requested_depth(text):
    prefixes = [
        text[start : start + 20]
        for start in build_suffix_array(np.frombuffer(text, np.uint8), 20)
    ]
    assert prefixes == sorted(text[start : start + 20] for start in range(len(text)))


def test_lattice_contains_all_piece_occurrences(codec):
    text = " международных  internationalization".encode()
    model = codec.model
    piece_to_id = {model.surfaces[piece_id]: piece_id for piece_id in model.text_ids}
    spans = [
        (start, end)
        for end in range(len(text) + 1)
        for start in range(end)
        if text[start:end] in piece_to_id
    ]
    actual = list(zip(*codec.segmenter.edges(np.frombuffer(text, np.uint8))))
    assert actual == [
        (start, end, piece_to_id[text[start:end]]) for start, end in spans
    ]


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_ids_match_sentencepiece_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    assert all(
        actual == library.encode(text)
        for actual, text in zip(ids.to_pylist(), texts)
        if "▁" not in text
    )


def test_single_piece_encoding_matches_sentencepiece(codec, library):
    texts = [
        codec.model.surfaces[piece_id].decode() for piece_id in codec.model.text_ids
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("span_bytes", [7, 64])
def test_span_boundaries_do_not_change_segmentation(
    span_bytes, codec, library, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "_SPAN_BYTES", span_bytes)
    texts = ["-" * 75 + " " * 41, "internationalization" * 3, "日本🙂международных" * 2]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_peak_memory_on_long_run_does_not_scale_with_lattice_edges(
    codec, library, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "_SPAN_BYTES", 1 << 12)
    text, _ = "-" * 100_000, codec.segmenter
    tracemalloc.start()
    ids, (_, peak_bytes) = (
        codec.encode(pa.array([text])),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)] and peak_bytes < 100 * len(text)


@pytest.mark.parametrize("span_bytes", [1 << 17, 3])
def test_unigram_model_selects_highest_scoring_path(span_bytes, tmp_path, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_SPAN_BYTES", span_bytes)
    # A hand-written vocabulary in the SentencePiece model format: (text, score, piece type).
    scores = {
        "▁": -2,
        "a": -3.5,
        "b": -3.25,
        "c": -4.125,
        "ab": -4.0625,
        "bc": -2.75,
        "▁a": -3,
        "▁abc": -9,
        "cab": -5,
    }
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
        *((*p, 1) for p in scores.items()),
    ]
    serialized_pieces = [
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    ]
    lossless_unigram = encode_protobuf_field(
        2, b"\x18\x01\x98\x02\x01"
    ) + encode_protobuf_field(3, b"\x20\x00")
    (path := tmp_path / "small.model").write_bytes(
        b"".join(encode_protobuf_field(1, piece) for piece in serialized_pieces)
        + lossless_unigram
    )
    texts = ["abc", "abcab cabc  bca", "añb", ""]
    actual = Codec(load_piece_model(path)).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=str(path)).encode(texts)


def test_rejects_lossy_model(model_file, tmp_path):
    (path := tmp_path / "lossy.model").write_bytes(
        model_file.read_bytes() + encode_protobuf_field(3, b"\x20\x01")
    )
    with pytest.raises(ValueError, match="normalises texts"):
        load_piece_model(path)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, EDGE_CASE_DOCUMENTS[:2], []],
    ids=["awkward", "wordless", "none"],
)
def test_documents_round_trip(spark, codec, rows):
    encoded_df = encode_documents(
        documents(spark, rows).selectExpr("*", "'old' AS n_tokens"),
        codec.model,
        verify=True,
    )
    decoded = decode_documents(
        encoded_df.withColumn("text", encoded_df.lang), codec.model
    ).collect()
    assert to_multiset(row[:5] for row in decoded) == to_multiset(rows)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or []) for row in decoded
    )


def test_decoding_tolerates_special_and_invalid_token_ids(spark, codec, library):
    ids = [1, *library.encode("hi"), None, -1, 10**6, library.piece_to_id("<0xC3>"), 2]
    assert (
        decode_documents(
            spark.createDataFrame([(ids,)], "token_ids array<int>"), codec.model
        )
        .first()
        .text
        == "hi�"
    )


def test_query_matches_sentencepiece(spark, sample, library):
    data_dir, connection = sample
    expected = [
        (doc_id, library.encode(text))
        for doc_id, text, *_ in connection.sql("FROM documents").fetchall()
    ]
    actual = queries.tokenize_documents(spark, data_dir).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, ids, len(ids), True) for doc_id, ids in expected
    )
