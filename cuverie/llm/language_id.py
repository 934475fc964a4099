"""Language identification with a byte-level bidirectional recurrent network.

The network reads the full text in both directions, with ASCII letters lowercased. It classifies every byte, and the
per-byte probabilities are mean-pooled over the document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuverie.functions.sql import case_when
from cuverie.llm import adam, batches
from cuverie.llm.gru import BiGru

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_WINDOW_BYTES, _WINDOWS_PER_STEP = 64, 48
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``sample_rows`` full texts are sampled, balanced across languages where possible.

    Training uses every sampled byte, with backpropagation truncated to 64-byte windows. Windows are oversampled for
    underrepresented languages, or when there are too few for ``steps`` steps. ``hidden`` is the hidden state size per
    direction.
    """

    sample_rows: int = 512
    hidden: int = 16
    steps: int = 300
    seed: int = 0


class LanguageIdentifier(NamedTuple):
    """A trained language classifier. ``network`` is None if ``languages`` is empty."""

    languages: list[str]
    network: BiGru | None


def train_language_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null lang or no letters in the text."""
    sample = _sample_training_rows(
        docs.where(r"lang IS NOT NULL AND text RLIKE r'\p{L}'"), config
    )
    if not len(sample):
        return LanguageIdentifier([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, mask, text_indices = _build_windows(sample["text"].combine_chunks())
    labels, rng = labels[text_indices], np.random.default_rng(config.seed)
    network = BiGru.random(config.hidden, len(languages), rng)
    min_windows = max(len(labels), config.steps * _WINDOWS_PER_STEP) // len(languages)
    by_language = (
        rng.permutation(np.flatnonzero(labels == label))
        for label in range(len(languages))
    )
    order = rng.permutation(
        np.concatenate(
            [np.resize(group, max(min_windows, len(group))) for group in by_language]
        )
    )
    steps = -(-len(order) // _WINDOWS_PER_STEP)
    # Every other window starts from an unrelated window's final state, so the network learns to handle language switches.
    minibatches = iter(np.resize(order, (steps, _WINDOWS_PER_STEP)))
    carry = network.blank_states(_WINDOWS_PER_STEP)

    def compute_gradients() -> BiGru:
        batch = next(minibatches)
        weights = mask[:, batch].astype(np.float32)
        carry[:, ::2] = 0
        return network.gradients(
            windows[:, batch], labels[batch], weights / weights.sum(), carry
        )

    adam.minimise(network, compute_gradients, steps, rate=0.03)
    return LanguageIdentifier(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its mean probability ``score``, and ``lang_share``, the fraction of bytes assigned to it.

    Only ``text`` is read, without truncation. A text that is null or has no letters gets ``und`` with both metrics 0, as
    does every text if the model had no training data. Ties go to the language that sorts first. Rows are classified
    independently, including duplicates. Other columns pass through unless an output column has the same name.
    """
    schema = "lang_pred string, score double, lang_share double"
    return batches.add_computed_columns(
        docs, "text", schema, lambda texts: _identify_batch(texts, model), _CHUNK_BYTES
    )


def _sample_training_rows(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    lang_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    # A uniform hash times the language's row count approximates the row's rank in a random ordering of that language.
    uniform_expr = f"pmod(xxhash64({config.seed}, doc_id, text), {1 << 52}) / {1 << 52}"
    count_expr = case_when(
        "lang", {language: f"{num_rows}L" for language, num_rows in lang_counts}, "0"
    )
    ranked_df = labelled_df.selectExpr(
        f"{uniform_expr} * {count_expr} AS rank", "lang", "text"
    )
    candidates_df = ranked_df.where(
        f"rank < {max(32, config.sample_rows // max(1, len(lang_counts)))}"
    )
    return (
        candidates_df.orderBy("rank", "lang", "text")
        .limit(config.sample_rows)
        .toArrow()
    )


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded byte windows, a mask of the non-padding positions, and each window's source text index."""
    data, offsets = batches.to_byte_buffer(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // _WINDOW_BYTES)
    text_indices = batches.owners(counts)
    mask = (
        np.arange(_WINDOW_BYTES)
        < (lengths[text_indices] - _WINDOW_BYTES * batches.segment_positions(counts))[
            :, None
        ]
    )
    windows = np.full(mask.shape, ord(" "), np.uint8)
    windows[mask] = np.frombuffer(data.tobytes().lower(), np.uint8)
    return windows.T, mask.T, text_indices


def _identify_batch(texts: pa.Array, model: LanguageIdentifier) -> list:
    labels = pa.array([UNDETERMINED, *model.languages])
    # Per text and label: the sum of the per-byte probabilities, and the number of bytes assigned that label.
    prob_sums, byte_counts = np.zeros((2, len(texts), len(labels)))
    if model.network:
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        data, offsets = batches.to_byte_buffer(pc.ascii_lower(texts.take(valid_rows)))
        for probs in model.network.probabilities(data, offsets):
            bounds = offsets.clip(0, probs.shape[1])
            offsets = offsets - probs.shape[1]
            in_chunk = np.flatnonzero(np.diff(bounds))
            for totals, values in (
                (prob_sums, probs),
                (byte_counts, probs == probs.max(axis=0)),
            ):
                totals[valid_rows[in_chunk], 1:] += np.add.reduceat(
                    values, bounds[in_chunk], axis=1, dtype=np.float64
                ).T
    best = prob_sums.argmax(axis=1)
    metrics = (
        totals[np.arange(len(texts)), best] / np.maximum(totals.sum(axis=1), 1)
        for totals in (prob_sums, byte_counts)
    )
    return [labels.take(best), *metrics]
