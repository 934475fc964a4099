"""Group near-duplicate embeddings using an exact, tiled similarity join along their principal axes.

After rotation onto those axes, the leading coordinates of two unit vectors account for most of their dot product, and
by Cauchy-Schwarz the rest add at most the product of their norms. Each tile accumulates coordinates in stages and
prunes vectors that can no longer reach the threshold. The remaining candidates are verified on the original vectors.

Exact duplicates are compared once. Each label's vectors are sorted along the first axis and split into blocks, so a
large label is spread across many tasks and distant blocks are never compared. Each tile returns counts and a spanning
forest instead of pairs. Because the search is exact, the number of tiles is still quadratic in the size of a label.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuverie.functions.sql import to_columns, named
from cuverie.llm.array_sums import sum_arrays
from cuverie.llm.links import SpanningForest, add_component_ids
from cuverie.operators.graphs import connected_components
from cuverie.operators.groups import lookup_join
from cuverie.operators.ordered import with_row_number
from cuverie.workspace import materialize_with_count, materialize

_IS_VALID_VECTOR = """coalesce(label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf')), false)"""
_DEDUP_KEY = "struct(xxhash64(label, embedding) AS high, hash(label, embedding) AS low)"

_FIRST_STAGE_DIMS = 16
_STRIP_ROWS, _STRIP_COLUMNS = 256, 2048

# A vector is shuffled once per block it is compared with, so block size scales with the table, up to a memory limit.
_LEAST_BLOCK_ROWS = 4096
_WANTED_BLOCKS = 64
_MOST_BLOCK_COMPONENTS = 1 << 22

# Tolerances that loosen the bounds so rounding errors cannot drop a link. The second is for single-precision bounds.
_SLACK, _SLACK_PER_COMPONENT = 1e-9, 2e-6

# Sums of products are aggregated in fixed point, as integer multiples of this value.
_PRECISION = 2.0**-20


class PrincipalAxes(NamedTuple):
    """The mean of a set of unit vectors, and their principal axes as columns in descending order of variance."""

    centre: np.ndarray
    rotation: np.ndarray


class _BoundStage(NamedTuple):
    """A pruning stage, which adds ``left[i] @ right[j]`` to the upper bound on the cosine of vectors i and j."""

    left: np.ndarray
    right: np.ndarray


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int | None = None
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with the same label and a double-precision cosine of at least ``threshold``.

    Returns vec_id, ``n_links`` (number of other rows linked to it), ``component_id`` (smallest id in its connected
    component) and ``kept`` (whether that id is its own) for each row. ``block_rows`` does not affect the result. By
    default it scales with the table size, and blocks are capped at about four million vector elements.

    A row has no links if its label or vector is null, or the vector is empty, zero or has a null or non-finite element.
    Vectors of different lengths never link. Duplicate rows link to each other, and a component's id is null only if all
    its ids are null. Empty input produces empty output, and extra columns are ignored.
    """
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    valid_df = df.where(_IS_VALID_VECTOR).withColumns(to_columns(key=_DEDUP_KEY))
    distinct_df = valid_df.groupBy("key", "label", "embedding").agg(
        *named(copies="count(*)", first_id="min(vec_id)")
    )
    distinct_df, num_distinct = materialize_with_count(
        distinct_df.withColumns(to_columns(length="size(embedding)"))
    )
    block_rows = block_rows or max(_LEAST_BLOCK_ROWS, num_distinct // _WANTED_BLOCKS)
    axes = fit_principal_axes(distinct_df)
    nodes = with_row_number(
        _with_positions(distinct_df, axes),
        ["label", "length", "position", "key"],
        "node",
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, axes, threshold)

    tiles = _assign_tiles(nodes, threshold, block_rows).groupBy(
        "label", "length", "tile"
    )
    tile_results = materialize(
        tiles.applyInArrow(compare, "node long, root long, links long")
    )
    components = connected_components(
        tile_results.selectExpr("node AS a", "root AS b").distinct()
    )
    groups = add_component_ids(
        nodes.select("node", "key", "copies", "first_id"), components
    )
    groups = groups.join(
        tile_results.groupBy("node").agg(*named(links="sum(links)")), "node", "left"
    )
    linked_df = lookup_join(valid_df.select("vec_id", "key"), groups, ["key"])
    linked_df = linked_df.selectExpr(
        "vec_id", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    result_df = linked_df.union(
        df.where(f"NOT {_IS_VALID_VECTOR}").selectExpr(
            "vec_id", "0L", "vec_id AS component_id"
        )
    )
    return result_df.withColumns(to_columns(kept="vec_id <=> component_id"))


def fit_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Fit PCA on the embeddings of the most common length. Others are compared unrotated, with the same result."""
    length_counts = (
        vectors.groupBy(*named(length="size(embedding)"))
        .count()
        .orderBy(["count", "length"], ascending=False)
    )
    length, _ = length_counts.first() or (0, 0)

    def sum_moments(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((length + 1, length + 1))
        for batch in record_batches:
            scaled, norms = _to_scaled_matrix(batch["embedding"])
            augmented = np.column_stack([scaled / norms[:, None], np.ones(len(norms))])
            total += augmented.T @ augmented
        return np.rint(total / _PRECISION)

    total = sum_arrays(
        vectors.where(f"size(embedding) = {length}").select("embedding"),
        sum_moments,
        (length + 1, length + 1),
    )
    moments = total / max(total[-1, -1], 1)
    mean = moments[-1, :-1]
    return PrincipalAxes(
        mean,
        np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))[1][:, ::-1].copy(),
    )


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaling each by a power of two to avoid overflow and underflow."""
    vectors = (
        embeddings.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _project_onto_axes(
    vectors: np.ndarray, norms: np.ndarray, axes: PrincipalAxes
) -> np.ndarray:
    unit_vectors = vectors / norms[:, None]
    return (
        (unit_vectors - axes.centre) @ axes.rotation
        if unit_vectors.shape[1] == len(axes.centre)
        else unit_vectors
    )


def _build_bound_stages(rotated: np.ndarray) -> list[_BoundStage]:
    """Build the factors that reduce each pruning stage to one matrix product. Stages double in width.

    The cosine is the dot product of two rotated rows plus an offset for each row, added in the first stage. Each stage
    adds its coordinates and the product of the suffix norms, and subtracts the previous stage's suffix norm product.
    """
    length = rotated.shape[1]
    stage_ends = sorted(
        {
            min(_FIRST_STAGE_DIMS << stage, length)
            for stage in range(length.bit_length())
        }
    )
    offsets = (1 - np.linalg.norm(rotated, axis=1) ** 2) / 2
    ones = np.ones(len(rotated))
    stages, corrections = [], ([offsets, ones], [ones, offsets])
    for start, end in pairwise([0, *stage_ends]):
        suffix_norms = np.linalg.norm(rotated[:, end:], axis=1)
        factors = (
            np.column_stack([rotated[:, start:end], suffix_norms, *correction])
            for correction in corrections
        )
        stages.append(_BoundStage(*(factor.astype(np.float32) for factor in factors)))
        corrections = ([suffix_norms], [-suffix_norms])
    return stages


def _with_positions(vectors: DataFrame, axes: PrincipalAxes) -> DataFrame:
    """Add a ``position`` column with each vector's projection onto the first axis."""

    def add_positions(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for length in pc.unique(batch["length"]):
                same_length = batch.filter(pc.equal(batch["length"], length))
                yield same_length.append_column(
                    "position",
                    pa.array(
                        _project_onto_axes(
                            *_to_scaled_matrix(same_length["embedding"]), axes
                        )[:, 0]
                    ),
                )

    return vectors.mapInArrow(
        add_positions, vectors.selectExpr("*", "0D AS position").schema
    )


def _max_link_distance(threshold: float) -> float:
    """Return the maximum distance between two linked unit vectors along any axis."""
    return (2 - 2 * threshold + _SLACK) ** 0.5


def _assign_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Replicate each node to every ``tile`` containing its block. A tile is a pair of blocks close on the first axis."""
    block_size_expr = (
        f"least({block_rows}, greatest({_MOST_BLOCK_COMPONENTS} div length, 1))"
    )
    nodes = nodes.withColumns(to_columns(block=f"node div {block_size_expr}"))
    group_cols = ["label", "length"]
    block_ranges = nodes.groupBy(*group_cols, "block").agg(
        *named(low="min(position)", high="max(position)")
    )
    max_distance = f"{_max_link_distance(threshold)!r}D"
    block_pairs = lookup_join(
        block_ranges,
        block_ranges.toDF(*group_cols, "other", "other_low", "other_high"),
        group_cols,
        "inner",
    )
    block_pairs = block_pairs.where(
        f"other_low - high <= {max_distance} AND low - other_high <= {max_distance}"
    )
    tiles = block_pairs.selectExpr(
        *group_cols, "block", "sort_array(array(block, other)) AS tile"
    )
    return lookup_join(
        nodes.select(*group_cols, "block", "node", "copies", "embedding"),
        tiles,
        [*group_cols, "block"],
        "inner",
    )


def _compare_tile(tile: pa.Table, axes: PrincipalAxes, threshold: float) -> pa.Table:
    """Return the spanning forest root and number of linked rows for each node with a link in this tile."""
    tile = tile.sort_by("node")
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors, norms = _to_scaled_matrix(tile["embedding"].combine_chunks())
    rotated = _project_onto_axes(vectors, norms, axes)
    stages = _build_bound_stages(rotated)
    min_bound = threshold - _SLACK_PER_COMPONENT * (
        rotated.shape[1] + _FIRST_STAGE_DIMS
    )
    left, right = (np.flatnonzero(blocks == block) for block in tile["tile"][0].as_py())
    forest = SpanningForest(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for chunk in _iter_tile_chunks(
        rotated[:, 0], left, right, _max_link_distance(threshold)
    ):
        rows, columns = _prune_candidates(stages, *chunk, min_bound)
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        is_linked = (cosines >= threshold) & (rows[:, None] < columns)
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        row_indices, column_indices = np.nonzero(
            is_linked & (forest.roots[rows, None] != forest.roots[columns])
        )
        forest.link(rows[row_indices], columns[column_indices])
    return pa.table(
        {"node": nodes, "root": nodes[forest.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_tile_chunks(
    positions: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cache-sized chunks of a tile that pair each left row with the later right rows within ``max_distance``."""
    right_positions = positions[right]
    for start in range(0, len(left), _STRIP_ROWS):
        rows = left[start : start + _STRIP_ROWS]
        candidates = right[
            right.searchsorted(rows[0], "right") : right_positions.searchsorted(
                positions[rows[-1]] + max_distance, "right"
            )
        ]
        for offset in range(0, len(candidates), _STRIP_COLUMNS):
            yield rows, candidates[offset : offset + _STRIP_COLUMNS]


def _prune_candidates(
    stages: list[_BoundStage], rows: np.ndarray, columns: np.ndarray, min_bound: float
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the rows and later columns that have a pair whose upper bound is at least ``min_bound`` at every stage."""
    bounds = (
        np.where(rows[:, None] < columns, np.float32(0), -np.inf)
        if rows[-1] >= columns[0]
        else 0
    )
    for stage in stages:
        bounds = stage.left[rows] @ stage.right[columns].T + bounds
        keep_mask = bounds.max(axis=1) >= min_bound
        rows, bounds = rows[keep_mask], bounds[keep_mask]
        keep_mask = (bounds >= min_bound).any(axis=0)
        columns = columns[keep_mask]
        bounds = bounds.compress(keep_mask, axis=1)
        if not len(rows):
            break
    return rows, columns
