"""Check token alignment against tokenizers and sentencepiece run on whole texts. All texts here are synthetic."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuverie.llm import tokenizer_pair
from cuverie.llm.perfect_hash import PerfectHash
from cuverie.llm.piece_model import get_tokenizer_path
from cuverie.llm.queries import align_tokenizers
from cuverie.llm.token_alignment import align_documents, count_links
from cuverie.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, document, documents

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c 　᠎'.;é1語🙂\x00",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair()


def reference_groups(text):
    """Return the text's alignment groups as (A token IDs, B token IDs, byte length) tuples."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = [b_tokenizer.id_to_piece(i) for i in b_ids]
    piece_bytes = [
        (
            bytes.fromhex(p[3:5])
            if b_tokenizer.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in zip(b_ids, pieces)
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return []
    a_ids = encoded.ids
    a_ends, b_ends = (
        {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (encoded.tokens, piece_bytes)
    )
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (
            a_ids[a_ends[start] : a_ends[end]],
            b_ids[b_ends[start] : b_ends[end]],
            end - start,
        )
        for start, end in spans
    ]


def reference_rows(docs):
    """Return (doc_id, n_a, n_b, n_groups, n_best, count_sum, groups) for each (doc_id, text), plus token pair counts."""
    grouped = [(doc_id, reference_groups(text)) for doc_id, text in docs]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b, _ in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    rows = [
        (
            doc_id,
            sum(len(a) for a, _, _ in groups),
            sum(len(b) for _, b, _ in groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b, _ in groups),
            sum(counts[a[-1], b[-1]] for a, b, _ in groups),
            ";".join(
                ",".join(map(str, a)) + "|" + ",".join(map(str, b))
                for a, b, _ in groups
            ),
        )
        for doc_id, groups in grouped
    ]
    return rows, counts


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(values):
    keys = np.array(sorted(values), np.int64)
    known, unknown = keys[::2], keys[1::2]
    perfect_hash = PerfectHash.of(np.tile(known, 2))
    assert (
        sorted(perfect_hash.slots(known)) == list(range(len(known)))
        and (perfect_hash.slots(unknown) == -1).all()
    )


def test_hash_uses_under_four_bits_per_key():
    keys = np.arange(200_000) // 400 << 32 | np.arange(200_000) % 400
    perfect_hash = PerfectHash.of(keys)
    assert np.array_equal(
        np.sort(perfect_hash.slots(keys)), np.arange(len(keys))
    ) and perfect_hash.bounds[-1] < 4 * len(keys)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *" " * 6, "▁"]), max_size=9).map("".join),
        max_size=6,
    )
)
def test_word_splitting_preserves_token_ids(pair, texts):
    aligned = pair.align(pa.array(texts, pa.string()))
    for side, ids in enumerate([aligned.a_ids, aligned.b_ids]):
        expected = [
            [i for group in reference_groups(text) for i in group[side]]
            for text in texts
        ]
        assert aligned.per_text(ids).to_pylist() == expected


def test_invalid_utf8_yields_no_tokens(pair):
    aligned = pair.align(pa.array([b"fine", b"not \xff fine"]))
    assert [bool(ids) for ids in aligned.per_text(aligned.a_ids).to_pylist()] == [
        True,
        False,
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, pair):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(20, "".join(FRAGMENTS)),
        document(21, " ".join(FRAGMENTS) + " "),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'mine' AS groups", "'mine' AS pair"
    )
    counts = count_links(docs_df, pair)
    actual = align_documents(docs_df, pair, counts, details=True).collect()
    expected, expected_counts = reference_rows(row[:2] for row in rows)
    assert to_multiset(
        (r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups)
        for r in actual
    ) == to_multiset(expected)
    assert {
        (row.a_id, row.b_id): row.pair_count for row in counts.table(spark).collect()
    } == expected_counts
    for row in actual:
        groups = reference_groups(row.text)
        expected_links = [
            (a[-1], b[-1], len(a), len(b), n_bytes, expected_counts[a[-1], b[-1]])
            for a, b, n_bytes in groups
        ]
        assert [link[:6] for link in row.links] == expected_links and row.pair == "mine"
        assert [row.a_ids, row.b_ids] == [
            [i for group in groups for i in group[side]] for side in (0, 1)
        ]


def test_unseen_token_pairs_have_zero_count(spark, pair):
    empty_df = documents(spark, [])
    counts = count_links(empty_df, pair)
    (row,) = align_documents(
        documents(spark, ["some new words"]), pair, counts
    ).collect()
    assert (row.n_groups, row.n_best, row.count_sum) == (3, 0, 0)
    assert (
        align_documents(empty_df, pair, counts).collect()
        == counts.table(spark).collect()
        == []
    )


def test_rejects_lossy_tokenizer_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenizerPair(get_tokenizer_path("word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        TokenizerPair()


def test_query_matches_reference_alignment(spark, sample):
    data_dir, connection = sample
    rows, _ = reference_rows(
        connection.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (*row[:4], *row[3:6], row[6] and hashlib.sha256(row[6].encode()).hexdigest())
        for row in rows
    ]
    result_df = align_tokenizers(spark, data_dir)
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def aligned_token_ids(pair, text):
    aligned = pair.align(pa.array([text]))
    return [
        aligned.per_text(ids).to_pylist()[0] for ids in (aligned.a_ids, aligned.b_ids)
    ]


def reference_token_ids(text):
    groups = reference_groups(text)
    return [
        [token_id for group in groups for token_id in group[side]] for side in (0, 1)
    ]


@pytest.mark.parametrize("unit", ["-", " ", "\n", "a", "0", "ab", "'s", "語🙂", "▁"])
def test_windowed_encoding_of_long_run_matches_full_text_encoding(
    unit, pair, monkeypatch
):
    text = unit * 100_001 + "x"
    encode = pair._a_ids
    window_sizes = []
    monkeypatch.setattr(
        TokenizerPair,
        "_a_ids",
        lambda _, window: window_sizes.append(len(window.encode())) or encode(window),
    )
    assert aligned_token_ids(pair, text) == reference_token_ids(text)
    assert unit == "▁" or max(window_sizes) <= tokenizer_pair._WINDOW_BYTES


def test_window_boundaries_do_not_change_token_ids(pair, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "_WINDOW_BYTES", 300)
    rng = random.Random(0)
    units = [unit for unit in [*FRAGMENTS, "-", "=", "'ll", "in"] if " " not in unit]
    for _ in range(150):
        runs = (
            unit * rng.choice([1, 1, 2, 3, 40])
            for unit in rng.choices(rng.sample(units, 5), k=150)
        )
        text = " " * rng.choice([0, 1, 3000]) + "".join(runs)
        assert aligned_token_ids(pair, text) == reference_token_ids(text)
