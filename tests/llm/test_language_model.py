import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cuverie.llm import batches, class_softmax, language_model, queries
from cuverie.llm.class_softmax import NUM_LEAVES, WIDTH, ClassSoftmax
from cuverie.llm.language_model import TrainingConfig, score_texts, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    ascii_lower,
    words_of,
)

SMALL_TRAINING_CONFIG = TrainingConfig(table_bits=14, tokens_per_shard=3000)


def tokens(text):
    return [*words_of(ascii_lower(text)), None]


def unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in tokens(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(
                sum(math.log10((c + 0.1) / smoothed_total) for c in freqs), rel=1e-9
            ),
        )

    return score, counts.total()


def skipping_text(seed):
    """Generate random open/fill/close triples, where each close token is determined by the token two positions back."""
    rng = random.Random(seed)
    return " ".join(
        f"open{(pair_id := rng.randrange(8))} fill{rng.randrange(50)} close{pair_id}"
        for _ in range(40)
    )


def test_leaf_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    softmax = ClassSoftmax.untrained(rng.random(NUM_LEAVES), 10)
    softmax.weights[:] = rng.normal(size=softmax.weights.shape)
    context = rng.integers(-(2**62), 2**62, (4, 1)).repeat(NUM_LEAVES, axis=1)
    assert (
        10 ** softmax.scorer()(context, np.arange(NUM_LEAVES))
    ).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("distinct_rows", [1, 7, 5000])
def test_scatter_add_accumulates_updates_for_duplicate_indices(distinct_rows):
    rng = np.random.default_rng(0)
    weights, updates = rng.integers(-9, 9, (2, 5000, WIDTH)).astype(np.float32)
    indices = rng.integers(distinct_rows, size=len(updates))
    expected = weights.copy()
    np.add.at(expected, indices, updates)
    class_softmax._scatter_add(
        weights, indices, weights[indices], updates, np.zeros(len(weights), np.int32)
    )
    assert np.array_equal(weights, expected)


def test_extreme_weights_give_finite_scores():
    rng = np.random.default_rng(0)
    softmax = ClassSoftmax.untrained(10.0 ** rng.integers(-1, 13, NUM_LEAVES), 10)
    softmax.weights[:] = rng.choice([-500, 500], softmax.weights.shape)
    scores = softmax.scorer()(
        rng.integers(2**62, size=(4, NUM_LEAVES)), np.arange(NUM_LEAVES)
    )
    assert np.isfinite(scores).all() and scores.max() <= 1e-6


def test_context_does_not_cross_document_boundaries():
    def extract_features(*texts):
        tokenized = language_model._tokenize(pa.array(texts, pa.string()))
        return language_model._hash_context_features(
            tokenized, batches.hash_words(tokenized.distinct)
        )

    texts = [None, "one", "", "one two three", "", None, "two one"]
    assert np.array_equal(
        extract_features(*texts), np.hstack([extract_features(text) for text in texts])
    )


def test_learns_skip_features_regardless_of_row_order_and_partitioning(spark):
    rows = [document(seed, skipping_text(seed)) for seed in range(200)]
    model = train_language_model(documents(spark, rows), SMALL_TRAINING_CONFIG)
    unseen = skipping_text(999)
    original_row, reversed_row = sorted(
        score_texts(
            documents(spark, [unseen, " ".join(unseen.split()[::-1])]), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    # The previous token's type alone gains log10(3) per token; predicting the close tokens adds log10(8) / 3.
    assert (
        original_row.score
        > original_row.base_score + 121 * (math.log10(3) + 0.1)
        > reversed_row.score
    )

    retrained_model = train_language_model(
        documents(spark, rows[::-1]).repartition(3), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.softmax.weights, model.softmax.weights)


@pytest.mark.parametrize("common_tokens", [TrainingConfig.common_tokens, 5])
def test_token_counts_are_exact_whether_broadcast_or_joined(spark, common_tokens):
    train_rows = EDGE_CASE_DOCUMENTS[:-2]
    model = train_language_model(
        documents(spark, train_rows),
        TrainingConfig(table_bits=14, common_tokens=common_tokens),
    )
    score_unigrams, total_tokens = unigram_scorer(row[1] for row in train_rows)
    conflicting_cols_df = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "1 AS rare", "2 AS row_id", "3 AS score"
    )
    actual = score_texts(conflicting_cols_df, model).collect()
    assert model.train_tokens == total_tokens and len(actual) == len(
        EDGE_CASE_DOCUMENTS
    )
    assert all(
        (doc_id, *score_unigrams(text)) in [row[:4] for row in actual]
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def reference_score(model, counts, text):
    """Compute a text's log10 probability by walking the softmax tree for each token."""
    tokenized, (softmax, leaves) = language_model._tokenize(pa.array([text])), (
        model.softmax,
        model.vocabulary.leaves,
    )
    features = language_model._hash_context_features(
        tokenized, batches.hash_words(tokenized.distinct)
    ).T.tolist()
    log_prob = 0
    for token, hashes in zip(tokens(text), features, strict=True):
        (leaf,), node = leaves.of(pa.array([token or ""])).tolist(), 0
        for digit in f"{leaf:0{len(softmax.nodes)}x}":
            weight_rows = [
                softmax.weights[(feature + node) % len(softmax.weights)]
                for feature in hashes
            ]
            odds = np.exp(softmax.log_priors[node] + sum(weight_rows), dtype=float)
            log_prob, node = log_prob + math.log10(
                odds[int(digit, 16)] / odds.sum()
            ), 16 * node + 1 + int(digit, 16)
        log_prob += math.log10((counts[token] + 0.1) / leaves.masses[leaf])
    return log_prob


@pytest.mark.parametrize(("own_leaves", "levels"), [(40, 3), (3000, 4)])
def test_scores_match_reference_hierarchical_softmax(own_leaves, levels, spark):
    texts = [*map(skipping_text, range(20)), " ".join(map(str, range(3000)))]
    config = TrainingConfig(
        table_bits=14,
        syncs=1,
        tokens_per_shard=2000,
        most_shards=2,
        own_leaves=own_leaves,
    )
    model = train_language_model(documents(spark, texts), config)
    eval_texts = [f"{skipping_text(99)} 17 unseen", ""]
    counts = Counter(token for text in texts for token in tokens(text))
    actual = [
        row.score
        for row in sorted(score_texts(documents(spark, eval_texts), model).collect())
    ]
    assert actual == pytest.approx(
        [reference_score(model, counts, text) for text in eval_texts], rel=1e-5
    )
    assert len(model.softmax.nodes) == levels and model.softmax.weights.any()


def test_multi_shard_perplexity_is_close_to_single_shard(spark, sample):
    docs_df = spark.read.parquet(f"{sample[0]}/documents.parquet")
    perplexities = []
    for tokens_per_shard in (10**9, 7500):
        config = TrainingConfig(table_bits=16, tokens_per_shard=tokens_per_shard)
        model = train_language_model(docs_df.where("doc_id % 10 > 0"), config)
        scored_df = score_texts(docs_df.where("doc_id % 10 = 0"), model)
        perplexities += scored_df.selectExpr(
            "pow(10, -sum(score) / sum(n_tokens))"
        ).first()
    assert (
        1 + model.train_tokens // (3 * 7500) >= 16
        and perplexities[1] < 1.1 * perplexities[0]
    )


def test_model_trained_on_empty_input_gives_finite_scores(spark):
    model = train_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    (row,) = score_texts(documents(spark, ["new words"]), model).collect()
    assert row[:4] == (0, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert score_texts(documents(spark, []), model).collect() == []


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample):
    data_dir, connection = sample
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score_unigrams, total_tokens = unigram_scorer(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    scored_df = queries.score_by_language_model(spark, data_dir)
    assert scored_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,base_score:double,"
        "score:double"
    )
    rows = scored_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == score_unigrams(
            texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
