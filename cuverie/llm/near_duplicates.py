"""Group near-duplicate documents: find candidates with banded min-max hashing (LSH), then verify on full shingle sets.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share a bucket, directly or transitively, form a neighbourhood (``hood``). Only their texts are re-read.
3. Each neighbourhood is split into blocks of bounded size, usually just one. A task compares a block's candidate pairs
   (nodes sharing a bucket) and returns a spanning forest of the matches. Each node's ``anchor``, the smallest node in
   its largest bucket, is replicated to its block, which connects the blocks of a large cluster in linear time.
4. Candidate pairs from different blocks that are still unconnected are compared in tiles of two blocks, unless one node
   has too many unique shingles to match anything. Only this remainder takes superlinear time.
5. When the remainder is large, as with pages built from one template, an exact prefix filter splits it into prefix
   groups (``circle``) of texts that share one of their rarest shingles, and texts are only compared within a group.

Bucket sizes are not capped and pairs are never materialized, so a match is missed only if the texts share no bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuverie.functions.sql import to_columns, named
from cuverie.llm import batches
from cuverie.llm.columns import ROW_HASH, pack_row, unpack_row
from cuverie.llm.links import SpanningForest, add_component_ids, add_components
from cuverie.llm.min_max_hashing import ShingleSets, build_shingle_sets
from cuverie.operators.graphs import connected_components
from cuverie.operators.groups import (
    semi_join,
    earliest_per_group,
    lookup_join,
    salted_lookup_join,
    sparse_lookup,
    without_broadcast,
)
from cuverie.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

_SET = ["set_high", "set_low"]
_DOCUMENT = ["doc_id", "text_hash"]
_DOCUMENT_KEY = "struct(doc_id, text_hash) AS key"

# Per-node overhead added to the text size, which bounds the number of short texts in a block.
_BYTES_PER_NODE = 1024

# Subgroup id (`party`) shared by components that are too small for their own blocks.
_POOLED_PARTY = -1

# Subgroup id for prefix group members that can only be the larger set of a match there, and so need no self-join.
_GUEST_PARTY = -2

# Up to this many blocks, comparing all pairs of blocks is cheaper than prefix filtering.
_SMALL_BLOCK_COUNT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection. Two sets match if their Jaccard similarity is at least ``percent``.

    The band count is chosen so that a pair exactly at the threshold shares no bucket with probability at most
    ``miss_chance``; more similar pairs are missed far less often. ``block_bytes`` bounds per-task memory and does not
    affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations_per_band: int = 4
    miss_chance: float = 3e-6
    block_bytes: int = 2 << 20

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - (self.percent / 100) ** (
            2 * self.permutations_per_band
        )
        return (
            math.ceil(math.log(self.miss_chance, band_miss_probability))
            if band_miss_probability
            else 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals doc_id.

    A null, empty or blank text has no shingles and matches nothing. Texts are compared in full, and the similarity
    threshold is inclusive. Duplicate rows get the same result; rows that only share an id are separate documents. A
    group's id is null only if all of its ids are null. Columns other than doc_id and text are ignored.
    """
    grouped = _assign_groups(docs, similarity)
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties, such as duplicate rows, are broken by content hash. Selection runs on
    keys only, and a retained row is not shuffled unless it shares both its id and its text with another row.
    """
    doc_counts = (
        _assign_groups(docs, similarity)
        .groupBy(*_DOCUMENT, "component", "component_id")
        .agg(*named(rows="count(*)"))
    )
    doc_counts = materialize(doc_counts)
    min_id_docs = doc_counts.where("doc_id <=> component_id")
    tie_stats = min_id_docs.groupBy("component", "doc_id").agg(
        *named(chosen="min(text_hash)", tied="sum(rows)")
    )
    tied_docs, tied_count = materialize_with_count(
        lookup_join(
            min_id_docs, tie_stats.where("tied > 1"), ["component", "doc_id"], "inner"
        )
    )
    excluded_keys = (
        doc_counts.where("NOT doc_id <=> component_id")
        .select(_DOCUMENT)
        .union(tied_docs.select(_DOCUMENT))
    )
    rows = pack_row(docs, doc_id="doc_id", text_hash="xxhash64(text)")
    deduplicated = sparse_lookup(rows, excluded_keys, _DOCUMENT, "left_anti")
    if tied_count:
        tie_winners = semi_join(
            rows, tied_docs.where("text_hash = chosen"), _DOCUMENT
        ).groupBy(_DOCUMENT)
        deduplicated = deduplicated.unionByName(
            tie_winners.agg(*named(row=f"min_by(row, {ROW_HASH})"))
        )
    return unpack_row(deduplicated)


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    fingerprints = materialize(_compute_fingerprints(texts, similarity))
    nodes = earliest_per_group(
        fingerprints.where("n_shingles > 0"), _SET, ["doc_id IS NULL", *_DOCUMENT]
    )
    nodes = materialize(
        nodes.withColumns(to_columns(node="monotonically_increasing_id()"))
    )
    labels = _find_linked_components(nodes, texts, similarity)
    groups = add_component_ids(
        nodes.selectExpr(*_SET, "node", "doc_id AS first_id"), labels
    )
    doc_digests = fingerprints.select(*_DOCUMENT, *_SET, "n_shingles")
    empty_docs = doc_digests.where("n_shingles = 0").withColumns(
        to_columns(component="bigint(NULL)", component_id="doc_id")
    )
    non_empty_docs = lookup_join(
        doc_digests.where("n_shingles > 0"),
        groups.select(*_SET, "component", "component_id"),
        _SET,
    )
    return non_empty_docs.unionByName(empty_docs)


def _compute_fingerprints(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_chunk(chunk: pa.Array) -> list:
        shingle_sets = build_shingle_sets(chunk, similarity.shingle_words)
        buckets = shingle_sets.buckets(
            similarity.bands, similarity.permutations_per_band
        )
        return [
            shingle_sets.sizes,
            *shingle_sets.digests(),
            batches.to_list_array(buckets),
        ]

    output_schema = "n_shingles long, set_high long, set_low long, buckets array<long>"
    with_weights = texts.withColumns(
        to_columns(weight=f"octet_length(text) + {_BYTES_PER_NODE}L")
    )
    return batches.add_computed_columns(
        with_weights, "text", output_schema, fingerprint_chunk
    ).drop("text")


def _find_linked_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for each node with a verified match."""
    postings = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(*named(head="min(node)", size="count(*)"))
        .where("size > 1")
    )
    postings = lookup_join(
        postings, without_broadcast(shared_buckets), ["bucket"], "inner"
    )
    bucket_heads = postings.groupBy("node").agg(
        *named(heads="collect_set(head)", anchor="max_by(head, struct(size, bucket))")
    )
    bucket_heads = materialize(bucket_heads)
    neighbourhoods = connected_components(
        bucket_heads.selectExpr("node AS a", "explode(heads) AS b")
    ).toDF("node", "hood")
    candidates = materialize(
        nodes.drop(*_SET)
        .join(neighbourhoods, "node")
        .join(bucket_heads.drop("heads"), "node")
    )
    candidate_texts = (
        semi_join(texts, candidates, _DOCUMENT)
        .selectExpr(_DOCUMENT_KEY, "text")
        .dropDuplicates(["key"])
    )
    members = (
        _assign_blocks(candidates, ["hood"], similarity)
        .selectExpr("*", _DOCUMENT_KEY)
        .join(candidate_texts, "key")
    )
    members, metrics = materialize_with_metrics(
        members.drop("key", *_DOCUMENT), divided="count_if(blocks > 1)"
    )

    tile_assignments = members.selectExpr(
        "struct(hood, block) AS tile", "explode(array(node, anchor)) AS node"
    )
    labels = connected_components(_confirmed(tile_assignments, members, similarity))
    if not metrics["divided"]:
        return labels
    labels = materialize(labels)
    multi_block_members = members.where("blocks > 1")
    remaining_edges = _confirmed(
        _assign_remaining_tiles(
            add_components(multi_block_members, labels), similarity
        ),
        multi_block_members,
        similarity,
    )
    return connected_components(remaining_edges.union(labels))


def _assign_blocks(
    nodes: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group's nodes into as many ``blocks`` as its total weight needs, adding each ``block``."""
    block_counts = nodes.groupBy(*keys).agg(
        *named(blocks=f"ceil(sum(weight) / {similarity.block_bytes})")
    )
    return lookup_join(nodes, block_counts, keys).withColumns(
        to_columns(block="pmod(xxhash64(node), blocks)")
    )


def _assign_remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (tile, node) so that every candidate pair from different components shares a tile, if it can match.

    A component large enough to fill a block forms its own subgroup (``party``), whose blocks need not be compared with
    each other. ``mingles`` marks the nodes that must also be compared within their subgroup.
    """
    members = materialize(members)
    matchable = members.drop("text", "blocks").join(
        _find_unmatchable_nodes(members, similarity), "node", "left_anti"
    )
    subgroup_expr = (
        f"if(sum(weight) >= {similarity.block_bytes}, component, {_POOLED_PARTY})"
    )
    matchable = lookup_join(
        matchable,
        members.groupBy("component").agg(*named(party=subgroup_expr)),
        ["component"],
    )
    block_assignments = _assign_blocks(
        matchable, ["hood", "party"], similarity
    ).withColumns(to_columns(mingles=f"party = {_POOLED_PARTY}"))
    block_assignments, metrics = materialize_with_metrics(
        block_assignments,
        crowded=f"count_if(mingles AND blocks > {_SMALL_BLOCK_COUNT})",
    )
    if metrics["crowded"]:
        block_assignments = materialize(
            _split_skewed_neighbourhoods(block_assignments, members, similarity)
        )

    block_key = "struct(hood, party, block) AS home"
    postings = block_assignments.selectExpr(
        "node", "party", "mingles", block_key, "explode(buckets) AS bucket"
    )
    bucket_blocks = postings.selectExpr("bucket", "home AS other").distinct()
    bucket_subgroups = postings.select("bucket", "party", "mingles").distinct()
    comparisons = lookup_join(
        bucket_blocks, without_broadcast(bucket_subgroups), ["bucket"], "inner"
    )
    comparisons = comparisons.where("party <> other.party OR mingles").drop("mingles")
    node_block_pairs = lookup_join(
        postings, without_broadcast(comparisons), ["bucket", "party"], "inner"
    )
    return node_block_pairs.selectExpr("sort_array(array(home, other)) AS tile", "node")


def _split_skewed_neighbourhoods(
    block_assignments: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split the pooled nodes of a skewed neighbourhood into prefix groups, where that shuffles fewer bytes.

    Each prefix group (``circle``) becomes a neighbourhood with its own buckets.
    """
    skewed = block_assignments.where(f"mingles AND blocks > {_SMALL_BLOCK_COUNT}")
    memberships = _prefix_filter_runs(
        semi_join(members, skewed, ["node"]), similarity
    ).join(skewed.drop("mingles"), "node")
    memberships = materialize(
        memberships.withColumns(to_columns(circle="xxhash64(hood, holders)"))
    )
    shuffle_bytes = (
        f"sum(weight) * ceil(sum(if(mingles, weight, 0)) / {similarity.block_bytes})"
    )
    prefix_groups = memberships.groupBy("hood", "circle").agg(
        *named(cost=shuffle_bytes, open="min(component) < max(component)")
    )
    prefix_groups = prefix_groups.where("open AND cost > 0")
    cost_deltas = prefix_groups.select("hood", "cost").union(
        skewed.selectExpr("hood", "-weight * blocks")
    )
    neighbourhoods_to_split = (
        cost_deltas.groupBy("hood")
        .agg(*named(circled="sum(cost) < 0"))
        .where("circled")
    )

    memberships = lookup_join(
        memberships,
        lookup_join(prefix_groups, neighbourhoods_to_split, ["hood"], "left_semi"),
        ["circle"],
        "left_semi",
    )
    salted_buckets = "transform(buckets, bucket -> bucket ^ circle)"
    group_columns = to_columns(
        hood="circle",
        party=f"if(mingles, {_POOLED_PARTY}, {_GUEST_PARTY})",
        buckets=salted_buckets,
    )
    base_assignments = lookup_join(
        block_assignments, neighbourhoods_to_split, ["hood"]
    ).withColumns(to_columns(mingles="mingles AND circled IS NULL"))
    prefix_assignments = _assign_blocks(
        memberships.drop("blocks").withColumns(group_columns),
        ["hood", "party"],
        similarity,
    )
    return base_assignments.select(block_assignments.columns).union(
        prefix_assignments.select(block_assignments.columns)
    )


def _prefix_filter_runs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, holders, mingles) for each shingle run that could contain the first shared shingle of a match.

    Shingles are ordered by ascending frequency. A run is the shingles that occur in exactly the same nodes, and
    ``holders`` is the hash of those nodes. A match's whole intersection lies at or after its first shared shingle, so
    that shingle must fall in a prefix of both sets, and in a shorter prefix, flagged by ``mingles``, of the smaller set
    (Xiao et al., 2008).
    """

    def explode_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk_slice in batches.iter_chunk_slices(batch["text"]):
                shingle_sets = build_shingle_sets(
                    batch["text"][chunk_slice], similarity.shingle_words
                )
                nodes = batch["node"][chunk_slice].take(
                    batches.owners(shingle_sets.sizes)
                )
                yield pa.record_batch(
                    {"node": nodes, "shingle": shingle_sets.hashes.view(np.int64)}
                )

    node_shingles = materialize(
        members.select("node", "text").mapInArrow(
            explode_shingles, "node long, shingle long"
        )
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(*named(size="count(*)", holders="bit_xor(xxhash64(node))"))
        .where("size > 1")
    )
    runs = (
        salted_lookup_join(node_shingles, shared_shingles, ["shingle"], ["node"])
        .groupBy("node", "size", "holders")
        .count()
    )
    window_columns = named(
        total="sum(count) OVER (PARTITION BY node)",
        rest="sum(count) OVER (PARTITION BY node ORDER BY size DESC NULLS LAST, holders DESC)",
    )
    prefixes = runs.select("*", *window_columns).where(
        f"size > 1 AND 100 * rest >= {similarity.percent} * total"
    )
    in_short_prefix = f"{100 + similarity.percent} * rest >= {2 * similarity.percent} * total AS mingles"
    return prefixes.selectExpr("node", "holders", in_short_prefix)


def _find_unmatchable_nodes(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes with too many unique shingles to reach the similarity threshold.

    A shingle that no other member has is in no intersection, and it enlarges the union with even the smallest set in
    the neighbourhood.
    """

    def count_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk_slice in batches.iter_chunk_slices(batch["text"]):
                shingle_sets = build_shingle_sets(
                    batch["text"][chunk_slice], similarity.shingle_words
                )
                shingles, first_indices, frequencies = np.unique(
                    shingle_sets.hashes.view(np.int64),
                    return_index=True,
                    return_counts=True,
                )
                nodes = batch["node"][chunk_slice].take(
                    batches.owners(shingle_sets.sizes)[first_indices]
                )
                yield pa.record_batch(
                    {"shingle": shingles, "node": nodes, "holders": frequencies}
                )

    partial_counts = members.select("node", "text").mapInArrow(
        count_shingles, "shingle long, node long, holders long"
    )
    unique_shingles = (
        partial_counts.groupBy("shingle")
        .agg(*named(node="min(node)", holders="sum(holders)"))
        .where("holders = 1")
    )
    node_stats = (
        unique_shingles.groupBy("node")
        .agg(*named(private="count(*)"))
        .join(members, "node")
    )
    node_stats = lookup_join(
        node_stats,
        members.groupBy("hood").agg(*named(smallest="min(n_shingles)")),
        ["hood"],
    )
    min_union_size = "greatest(n_shingles, smallest + private)"
    return node_stats.where(
        f"100 * (n_shingles - private) < {similarity.percent} * {min_union_size}"
    ).select("node")


def _confirmed(
    seats: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs per tile and return the edges (a, b) of a spanning forest of the matches.

    ``seats`` holds the (tile, node) assignments.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[
            _build_spanning_forest(shingle_sets, buckets, similarity.percent).roots
        ]
        return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    node_payloads = without_broadcast(members.select("node", "buckets", "text"))
    return (
        lookup_join(seats.distinct(), node_payloads, ["node"], "inner")
        .groupBy("tile")
        .applyInArrow(verify_tile, "a long, b long")
    )


def _build_spanning_forest(
    shingle_sets: ShingleSets, buckets: np.ndarray, percent: int
) -> SpanningForest:
    """Link the candidate pairs that meet the Jaccard threshold. Sets are intersected as bitmaps of shared shingles."""
    _, shingle_ids, frequencies = np.unique(
        shingle_sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    bit_positions = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(buckets), 1 + bit_positions.max(initial=0) // 64), np.int64)
    np.bitwise_or.at(
        bitmaps,
        (batches.owners(shingle_sets.sizes)[is_shared], bit_positions // 64),
        1 << bit_positions % 64,
    )

    forest = SpanningForest(len(buckets))
    for i in range(1, len(buckets)):
        candidates = np.flatnonzero((buckets[:i] == buckets[i]).any(axis=1))
        intersection_sizes = np.bitwise_count(
            (bitmaps[candidates] & bitmaps[i]).view(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            100 * intersection_sizes
            >= percent
            * (
                shingle_sets.sizes[candidates]
                + shingle_sets.sizes[i]
                - intersection_sizes
            )
        ]
        forest.link(candidates, np.full(len(candidates), i))
    return forest
