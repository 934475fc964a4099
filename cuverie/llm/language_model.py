"""Distributed training and text scoring for a hashed maximum-entropy language model.

A text is tokenized into words, with ASCII letters lowercased, followed by an end-of-text token. A token's features are
the previous token, the previous two tokens, the token two positions back (a skip-gram), and the previous token's
suffix. ``ClassSoftmax`` predicts the token's leaf from these features. The most frequent tokens each have a dedicated
leaf. All others share leaves by suffix bucket and split the leaf's probability by their exact counts, with some mass
reserved for an unseen token. The vocabulary is therefore unbounded, and training starts from a unigram model with
add-0.1 smoothing.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import to_columns, named
from cuverie.llm import batches
from cuverie.llm.array_sums import sum_arrays
from cuverie.llm.batches import TokenizedTexts
from cuverie.llm.class_softmax import (
    NUM_LEAVES,
    LEVELS,
    WIDTH,
    ClassSoftmax,
    estimate_convergence,
)
from cuverie.operators.groups import lookup_join, without_broadcast
from cuverie.workspace import materialize, materialize_with_metrics, resolve_output_dir

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
SMOOTHING = 0.1

_NUM_SHARED_LEAVES = NUM_LEAVES // 2
_MAX_COMMON_TOKEN_BYTES = 64
_COUNTING_BYTES, _MODEL_BYTES = 8 << 20, 2 << 20

# Weight deltas are quantized to integer multiples of this step for transfer.
_QUANTIZATION_STEP = 1 / 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Documents are hashed into rounds, and each round into shards of about ``tokens_per_shard``.

    In each round, all shards train from the same weights and their deltas are then merged. There are ``syncs`` rounds,
    or more if needed to keep each round within ``most_shards`` shards. Each document is trained on exactly once.
    The ``own_leaves`` most frequent tokens get dedicated leaves. ``common_tokens`` limits how many token counts are sent
    to every task; the rest are looked up with a join, which gives the same result.
    """

    table_bits: int = 18
    syncs: int = 3
    tokens_per_shard: int = 2_000_000
    most_shards: int = 8192
    rate: float = 0.6
    own_leaves: int = NUM_LEAVES - _NUM_SHARED_LEAVES
    common_tokens: int = 1 << 18


class LeafAssignment(NamedTuple):
    """Token-to-leaf mapping: dedicated leaves for ``owners``, shared leaves by suffix bucket, and each leaf's mass."""

    owners: pa.Array
    own: np.ndarray
    shared: np.ndarray
    masses: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        leaves = self.shared[_suffix_buckets(tokens)]
        ranks = pc.index_in(tokens, self.owners).fill_null(-1).to_numpy()
        leaves[ranks >= 0] = self.own[ranks[ranks >= 0]]
        return leaves


class Vocabulary(NamedTuple):
    """Lookup data for scoring tasks: the leaf assignment, and the common tokens with their counts, sorted by hash."""

    leaves: LeafAssignment
    hashes: np.ndarray
    tokens: pa.Array
    uses: np.ndarray

    def uses_of(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's training count, or 0 if it is not a common token."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        indices = np.empty(len(hashes), np.int64)
        order = np.argsort(hashes)
        indices[order] = np.searchsorted(self.hashes[:-1], hashes[order])
        return self.uses[indices] * pc.equal(
            self.tokens.take(indices), tokens
        ).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a materialized table of ``distinct_tokens`` rows whose ``uses`` sum to ``train_tokens``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    softmax: ClassSoftmax


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token of every row. The result is independent of row order and partitioning.

    A null or empty text counts as one end-of-text token. Rows are not deduplicated, and ids only affect the shuffling.
    """
    partial_counts_df = docs.select("text").mapInArrow(
        _count_tokens, "token string, ending long, uses long"
    )
    counts_df = partial_counts_df.groupBy("token", "ending").agg(
        *named(uses="sum(uses)")
    )
    counts_df, totals = materialize_with_metrics(
        counts_df, tokens="coalesce(sum(uses), 0)", kinds="count(*)"
    )
    vocabulary = _build_vocabulary(counts_df, config.common_tokens, config.own_leaves)
    softmax = ClassSoftmax.untrained(vocabulary.leaves.masses, config.table_bits)
    num_rounds = max(
        config.syncs,
        1 + totals["tokens"] // (config.most_shards * config.tokens_per_shard),
    )
    num_shards = 1 + totals["tokens"] // (num_rounds * config.tokens_per_shard)
    assigned_df = docs.selectExpr("xxhash64(doc_id, text) AS luck", "text").withColumns(
        to_columns(turn=f"pmod(luck, {num_rounds})")
    )
    if num_rounds > config.syncs:
        # Write one partition per round, so that partition pruning avoids rescanning all texts in every round.
        assigned_df.write.parquet(
            path := resolve_output_dir(docs.sparkSession), partitionBy="turn"
        )
        assigned_df = docs.sparkSession.read.schema(assigned_df.schema).parquet(path)
    for round_idx in range(num_rounds):
        round_df = assigned_df.where(f"turn = {round_idx}")
        round_df = round_df.repartitionById(
            num_shards, F.hash("luck")
        ).sortWithinPartitions("luck")
        softmax = _train_round(
            softmax,
            vocabulary.leaves,
            round_df.select("text"),
            config.rate / math.sqrt(1 + round_idx),
        )
    return LanguageModel(
        counts_df, totals["tokens"], totals["kinds"], vocabulary, softmax
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score, score and perplexity for each row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` under the smoothed unigram
    model. A null or empty text is scored as one end-of-text token. A model trained on no rows treats all tokens as
    unseen. Every row is scored, regardless of its id or length. Columns other than doc_id and text are ignored.
    """
    scorer = _Scorer(model.vocabulary, model.softmax)
    schema = "n_tokens long, n_common long, log_leaves double, log_common double, rare array<string>"
    scored_df = batches.add_computed_columns(
        docs.select("doc_id", "text"), "text", schema, scorer, _MODEL_BYTES
    )
    scored_df = materialize(
        scored_df.drop("text").withColumns(
            to_columns(row_id="monotonically_increasing_id()")
        )
    )
    rare_df = scored_df.selectExpr("row_id", "explode(rare) AS token")
    rare_df = lookup_join(rare_df, without_broadcast(model.counts), ["token"], "inner")
    # Rare tokens are first scored as unseen. Matched ones are then corrected by the ratio of smoothed to unseen count.
    matched_df = rare_df.groupBy("row_id").agg(
        *named(n_found="count(*)", log_found=f"sum(log10(1 + uses / {SMOOTHING}D))")
    )
    log_counts = (
        f"log_common + size(rare) * log10({SMOOTHING}D) + coalesce(log_found, 0)"
    )
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    return (
        scored_df.join(matched_df, "row_id", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(n_found, 0) AS n_known",
            f"{log_counts} - n_tokens * log10({total_mass!r}D) AS base_score",
            f"least({log_counts} + log_leaves, 0) AS score",
        )
        .withColumns(to_columns(perplexity="pow(10, -score / n_tokens)"))
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    distinct, codes, counts = batches.split_words(pc.ascii_lower(texts))
    codes_with_end = np.insert(codes, np.cumsum(counts), len(distinct))
    return TokenizedTexts(
        pa.concat_arrays([distinct, pa.array([END], distinct.type)]),
        codes_with_end,
        counts + 1,
    )


def _suffix_buckets(tokens: pa.Array) -> np.ndarray:
    return batches.hash_suffixes(tokens).view(np.int64) % _NUM_SHARED_LEAVES


def _hash_context_features(tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return each token's hashed n-gram, skip-gram and suffix features. Context before a text's start is zero-padded."""
    suffix_hashes = batches.hash_suffixes(tokens.distinct)
    starts = batches.counts_to_offsets(tokens.counts)[:-1]
    bigram, trigram, skipgram, suffix = features = np.empty(
        (4, len(tokens.codes)), np.uint64
    )
    for feature, values, lag in (
        (bigram, hashes, 1),
        (skipgram, hashes, 2),
        (suffix, suffix_hashes, 1),
    ):
        batches.mix64(values + np.uint64(lag)).take(
            tokens.codes[:-lag], out=feature[lag:], mode="clip"
        )
        for position in range(lag):
            feature[starts[tokens.counts > position] + position] = 0
    np.add(bigram, skipgram, out=trigram)
    features += batches.mix64(np.arange(len(features), dtype=np.uint64))[:, None]
    return features.view(np.int64)


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in batches.iter_text_chunks(rows, _COUNTING_BYTES):
        distinct, codes, _ = _tokenize(texts)
        yield pa.record_batch(
            {
                "token": distinct,
                "ending": _suffix_buckets(distinct),
                "uses": np.bincount(codes),
            }
        )


def _build_vocabulary(
    counts_df: DataFrame, max_tokens: int, max_dedicated_leaves: int
) -> Vocabulary:
    """Collect up to ``max_tokens`` of the most frequent tokens, and number the leaves by descending mass.

    Tokens are selected in whole log-frequency bands, of which there are a few hundred, to avoid a global sort.
    """
    short_tokens_df = counts_df.where(
        f"octet_length(token) <= {_MAX_COMMON_TOKEN_BYTES}"
    )
    banded_df = short_tokens_df.withColumns(to_columns(band="int(8 * log2(uses))"))
    band_sizes = sorted(banded_df.groupBy("band").count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in band_sizes]), max_tokens, side="right"
    )
    common = (
        banded_df.where(f"band > {band_sizes[cutoff].band}")
        if cutoff < len(band_sizes)
        else banded_df
    )
    common = common.toArrow().sort_by([("uses", "descending"), ("token", "ascending")])

    shared_mass = np.full(_NUM_SHARED_LEAVES, SMOOTHING)
    for bucket, token_count, num_distinct in (
        counts_df.groupBy("ending").agg(F.sum("uses"), F.count("*")).collect()
    ):
        shared_mass[bucket] += token_count + SMOOTHING * num_distinct
    top_tokens = common.slice(0, max_dedicated_leaves)
    top_mass = top_tokens["uses"].to_numpy() + SMOOTHING
    np.subtract.at(shared_mass, top_tokens["ending"].to_numpy(), top_mass)
    levels = next(
        levels
        for levels in count(LEVELS)
        if WIDTH**levels >= len(shared_mass) + len(top_mass)
    )
    masses = np.concatenate(
        [
            shared_mass,
            top_mass,
            np.zeros(WIDTH**levels - len(shared_mass) - len(top_mass)),
        ]
    )
    mass_order = np.argsort(-masses, kind="stable")
    shared_leaves, top_leaves, _ = np.split(
        np.argsort(mass_order), [len(shared_mass), len(shared_mass) + len(top_mass)]
    )
    leaves = LeafAssignment(
        pa.array(top_tokens["token"].to_pylist(), pa.string()),
        top_leaves,
        shared_leaves,
        masses[mass_order],
    )
    hashes, order = np.unique(
        batches.hash_words(common["token"].combine_chunks()), return_index=True
    )
    return Vocabulary(
        leaves,
        hashes,
        common["token"].take(order).combine_chunks(),
        common["uses"].to_numpy()[order],
    )


def _train_round(
    softmax: ClassSoftmax, leaves: LeafAssignment, shards_df: DataFrame, rate: float
) -> ClassSoftmax:
    """Train a model replica on each partition, and merge the deltas to approximate a single sequential pass.

    A weight row updated often in every replica is near its optimum in each, so its deltas should be averaged. The deltas
    of a rarely updated row should be summed. Both cases follow from scaling the summed delta by ``estimate_convergence``
    of the total visits, divided by the sum of the per-replica estimates.
    """

    def train_shard(rows: Iterator[pa.RecordBatch]) -> np.ndarray:
        replica = softmax.working_copy()
        visits = np.zeros(len(softmax.weights), np.int64)
        for texts in batches.iter_text_chunks(rows, _MODEL_BYTES):
            tokens = _tokenize(texts)
            features = _hash_context_features(
                tokens, batches.hash_words(tokens.distinct)
            )
            replica.learn(
                features, leaves.of(tokens.distinct)[tokens.codes], visits, rate
            )
        stats = (replica.weights - softmax.weights).ravel(), estimate_convergence(
            visits, rate
        )
        return np.concatenate(
            [*(np.rint(stat / _QUANTIZATION_STEP) for stat in stats), visits],
            dtype=np.int32,
            casting="unsafe",
        )

    total = sum_arrays(shards_df, train_shard, (WIDTH + 2, len(softmax.weights)))
    delta_sum, (convergence_sum, visits) = (
        total[:WIDTH].reshape(softmax.weights.shape),
        total[WIDTH:],
    )
    delta = (
        delta_sum
        * (estimate_convergence(visits, rate) / np.maximum(convergence_sum, 1))[:, None]
    )
    return softmax._replace(weights=softmax.weights + delta.astype(np.float32))


@dataclass
class _Scorer:
    """Computes the score terms that need no join, and lists the rare tokens whose counts must still be looked up."""

    vocabulary: Vocabulary
    softmax: ClassSoftmax

    @cached_property
    def _log10_probabilities(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build the scoring function lazily in each task, since serialization does not preserve array alignment."""
        return self.softmax.scorer()

    def __call__(self, texts: pa.Array) -> list:
        distinct, codes, counts = tokens = _tokenize(texts)
        hashes = batches.hash_words(distinct)
        leaves = self.vocabulary.leaves.of(distinct)
        freqs = self.vocabulary.uses_of(distinct, hashes)
        log_leaves = self._log10_probabilities(
            _hash_context_features(tokens, hashes), leaves.take(codes)
        )
        log_leaves -= np.log10(self.vocabulary.leaves.masses[leaves]).take(codes)
        is_common = (freqs > 0).take(codes)
        log_freqs = ((freqs > 0) * np.log10(freqs + SMOOTHING)).take(codes)
        starts = batches.counts_to_offsets(counts)[:-1]
        per_token = (is_common.astype(np.int64), log_leaves, log_freqs)
        n_common, *log_sums = (np.add.reduceat(values, starts) for values in per_token)
        rare = pa.ListArray.from_arrays(
            batches.counts_to_offsets(counts - n_common),
            distinct.take(codes[~is_common]),
        )
        return [counts, n_common, *log_sums, rare]
