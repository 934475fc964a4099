"""Align two tokenizations of each document, and count the token pairs that share an end offset across the corpus.

Offsets where both an A token and a B token end split a text into groups, and those two tokens form the group's link.
The counts of linked id pairs identify the best A token for each B token, which is needed for cross-tokenizer
distillation and for transferring embeddings between vocabularies.

1. The first pass aligns the documents, and each task materializes its distinct pairs with partial counts.
2. A minimal perfect hash function indexes the corpus's distinct pairs.
3. The partial counts are converted to dense vectors using that index and summed by tree aggregation.
4. The second pass realigns the documents and looks up each link, verifying its key. Text is never shuffled.

When two tokens share an end offset, one is a suffix of the other. The number of distinct pairs is thus at most about
twice the vocabularies' size in bytes, regardless of corpus size, so the hash and counts can be sent to every task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cuverie.llm import batches
from cuverie.llm.array_sums import sum_arrays
from cuverie.llm.perfect_hash import PerfectHash
from cuverie.llm.tokenizer_pair import Alignment, TokenizerPair
from cuverie.workspace import materialize

_BATCH_BYTES = 8 << 20
_ID_BITS = 32

_SUMMARY_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_best long, count_sum long, groups string"
)
_DETAILS_SCHEMA = """a_ids array<int>, b_ids array<int>,
    links array<struct<a_id: int, b_id: int, n_a: int, n_b: int, n_bytes: int, pair_count: long, is_best: boolean>>"""


class LinkCounts(NamedTuple):
    """Each id pair's link count and whether it is the highest for its B id, indexed by perfect hash slot."""

    pairs: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a DataFrame of (a_id, b_id, pair_count, is_best)."""
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(self.pairs.keys, 1 << _ID_BITS)
        )
        columns = {
            "a_id": a_ids,
            "b_id": b_ids,
            "pair_count": self.counts,
            "is_best": self.is_best,
        }
        return spark.createDataFrame(pa.table(columns))


def count_links(docs: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count the links in every full ``text``, including duplicate rows. Empty input produces no pairs."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = pa.table(
            {"pair": np.zeros(0, np.int64), "links": np.zeros(0, np.int64)}
        )
        for texts in batches.iter_text_chunks(record_batches, _BATCH_BYTES):
            alignment = tokenizers.align(texts)
            word_counts = np.bincount(
                alignment.uses.values, minlength=len(alignment.links)
            )
            chunk_counts = pa.table(
                {
                    "pair": _pack_pair_keys(alignment),
                    "links": word_counts.repeat(np.diff(alignment.links.offsets)),
                }
            )
            totals = (
                pa.concat_tables([totals, chunk_counts])
                .group_by("pair", use_threads=False)
                .aggregate([("links", "sum")])
            )
            totals = totals.rename_columns(["pair", "links"])
        yield from totals.filter(pc.field("links") > 0).to_batches()

    partial_counts = materialize(
        docs.select("text").mapInArrow(count_partition, "pair long, links long")
    )
    pairs = PerfectHash.of(
        partial_counts.select("pair").distinct().toArrow()["pair"].to_numpy()
    )

    def to_dense_vector(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vector = np.zeros(len(pairs.keys), np.int64)
        for batch in record_batches:
            np.add.at(
                vector, pairs.slots(batch["pair"].to_numpy()), batch["links"].to_numpy()
            )
        return vector

    counts = sum_arrays(partial_counts, to_dense_vector, pairs.keys.shape)
    b_ids = pairs.keys % (1 << _ID_BITS)
    max_counts = np.zeros(len(tokenizers.surfaces[1]), np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return LinkCounts(pairs, counts, counts == max_counts[b_ids])


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: LinkCounts,
    details: bool = False,
) -> DataFrame:
    """Add each text's token counts ``n_a`` and ``n_b``, its group count ``n_groups`` (one link each), and its groups.

    ``groups`` serializes the groups as token ids, like ``a1,a2|b1;a3|b2,b3``. ``count_sum`` sums the links' pair counts,
    and ``n_best`` is the number of links whose pair is the most frequent for its B id, including ties. Pairs missing
    from ``counts`` count as 0. If ``details`` is set, the arrays ``a_ids``, ``b_ids`` and ``links`` are also added.

    Texts are encoded without truncation in batches of a few megabytes, or alone if larger. A text that is null, empty
    or does not round-trip byte for byte through both tokenizers gets zero counts and empty groups and arrays. Each
    input row, including duplicates, yields one output row. Other columns pass through unless a result overwrites them.
    """

    def align_batch(texts: pa.Array) -> list:
        alignment = tokenizers.align(texts)
        slots = counts.pairs.slots(_pack_pair_keys(alignment))
        word_offsets = alignment.links.offsets
        pair_count = np.append(counts.counts, 0)[slots]
        is_best = np.append(counts.is_best, False)[slots]
        word_metrics = [
            np.diff(lists.offsets)
            for lists in (alignment.a_ids, alignment.b_ids, alignment.links)
        ]
        word_metrics += [
            batches.segment_sums(values, word_offsets.to_numpy())
            for values in (is_best, pair_count)
        ]
        results = [*map(alignment.totals, word_metrics), _format_groups(alignment)]
        if details:
            field_names = [
                *alignment.links.type.value_type.names,
                "pair_count",
                "is_best",
            ]
            links = pa.StructArray.from_arrays(
                [*alignment.links.values.flatten(), pair_count, is_best], field_names
            )
            results += map(
                alignment.per_text,
                [
                    alignment.a_ids,
                    alignment.b_ids,
                    pa.ListArray.from_arrays(word_offsets, links),
                ],
            )
        return results

    return batches.add_computed_columns(
        docs,
        "text",
        f"{_SUMMARY_SCHEMA}, {_DETAILS_SCHEMA}" if details else _SUMMARY_SCHEMA,
        align_batch,
        _BATCH_BYTES,
    )


def _pack_pair_keys(alignment: Alignment) -> np.ndarray:
    a_ids, b_ids = (
        alignment.links.values.field(name).to_numpy() for name in ("a_id", "b_id")
    )
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


def _format_groups(alignment: Alignment) -> pa.Array:
    def join_segments(
        parts: pa.Array, offsets: np.ndarray | pa.Array, separator: str
    ) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)

    id_strings = [
        join_segments(
            ids.values.cast(pa.string()),
            batches.counts_to_offsets(
                alignment.links.values.field(count_field).to_numpy()
            ),
            ",",
        )
        for ids, count_field in ((alignment.a_ids, "n_a"), (alignment.b_ids, "n_b"))
    ]
    word_groups = join_segments(
        pc.binary_join_element_wise(*id_strings, "|"), alignment.links.offsets, ";"
    )
    return join_segments(
        word_groups.take(alignment.uses.values), alignment.uses.offsets, ";"
    )
