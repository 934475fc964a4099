import math

import numpy as np
import pytest

from cuverie.llm import queries
from cuverie.llm.similar_vectors import fit_principal_axes, group_similar_vectors
from tests.llm.corpora import to_multiset, min_reachable_ids


def vectors(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def reference_groups(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    ids, unit_vectors, labels = zip(
        *((vec_id, normalize(vector), label) for vec_id, vector, label in rows)
    )

    def is_similar(i, j):
        comparable = (
            labels[i] is not None
            and labels[i] == labels[j]
            and unit_vectors[i] is not None
            and unit_vectors[j] is not None
        )
        return bool(
            i != j
            and comparable
            and len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    component_ids = min_reachable_ids(ids, is_similar)
    indices = range(len(ids))
    return [
        (
            ids[i],
            sum(is_similar(i, j) for j in indices),
            component_ids[i],
            ids[i] == component_ids[i],
        )
        for i in indices
    ]


@pytest.mark.parametrize("block_rows", [None, 40])
def test_links_match_brute_force_at_any_block_size(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0.3, np.geomspace(3, 0.3, 40), (25, 40))
    points = centroids[
        rng.integers(25, size=450) % rng.integers(1, 26, size=450)
    ] + rng.normal(0, 0.2, (450, 40))
    arc = np.pad(
        [[math.cos(step * 0.15), math.sin(step * 0.15)] for step in range(30)],
        ((0, 0), (0, 38)),
    )
    labelled = [
        (point, i % 3 // 2)
        for i, point in enumerate([*points, *points[:60], *(7 * points[:30])])
    ]
    labelled += [(point, 0) for point in arc]
    rows = [
        (int(i), point.tolist(), label)
        for i, (point, label) in zip(rng.permutation(len(labelled)), labelled)
    ]
    expected = reference_groups(rows)
    assert to_multiset(
        group_similar_vectors(vectors(spark, rows), block_rows=block_rows).collect()
    ) == to_multiset(expected)
    assert 0.1 < np.mean([kept for *_, kept in expected]) < 0.9


def test_rounding_in_pruning_bounds_drops_no_links_in_large_tiles(spark):
    rng = np.random.default_rng(1)
    points, tangents = rng.normal(0.2, np.geomspace(2, 0.5, 70), (2, 2600, 70))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tangents -= points * (points * tangents).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    cosines = 0.98 + np.resize([1e-12, -1e-12], (len(points), 1))
    pairs = np.stack(
        [points, cosines * points + np.sqrt(1 - cosines**2) * tangents], axis=1
    ).reshape(-1, 70)
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(pairs)]
    expected = [
        (i, 1, i - i % 2, i % 2 == 0) if i % 4 < 2 else (i, 0, i, True)
        for i in range(len(rows))
    ]
    assert to_multiset(
        group_similar_vectors(vectors(spark, rows)).collect()
    ) == to_multiset(expected)


def test_counts_each_link_once_in_dense_cluster(spark):
    cluster = np.random.default_rng(2).normal(1, 0.01, (5000, 20))
    result_df = group_similar_vectors(
        vectors(spark, [(i, point.tolist(), 0) for i, point in enumerate(cluster)])
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (i, 4999, 0, i == 0) for i in range(5000)
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e300, 1e299], 1),
        (6, [1e-300, 0.0], 1),
    ]
    rows += [
        (7, [2.0, 0.0, 0.1], 1),
        (None, [0.0, 1.0], 1),
        (None, None, None),
        (8, [-1.0, 0.0], 1),
    ]
    conflicting_df = vectors(spark, rows).selectExpr(
        "*", "'x' AS node", "0 AS key", "0 AS length", "NULL AS n_links"
    )
    assert to_multiset(group_similar_vectors(conflicting_df).collect()) == to_multiset(
        reference_groups(rows)
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0000001], 0)]
    actual = group_similar_vectors(vectors(spark, rows), threshold=0.8).collect()
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(vectors(spark, [])).collect() == []


def test_first_principal_axis_has_highest_variance(spark):
    points = np.random.default_rng(0).normal([9, 0, 0], [0.1, 0.2, 2], (200, 3))
    axes = fit_principal_axes(
        vectors(spark, [(0, point.tolist(), 0) for point in points])
    )
    assert abs(axes.rotation[2, 0]) > 0.99 and axes.centre[0] > 0.9


def test_query_matches_reference_sql(assert_matches_sql):
    schema = assert_matches_sql(queries.group_similar_embeddings)
    assert (
        schema
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
