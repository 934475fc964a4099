"""Test whitening against a direct eigendecomposition of the covariance matrix. All vectors are synthetic."""

import math

import numpy as np
import pytest

from cuverie.llm.array_sums import tree_sum_vectors
from cuverie.llm.lanczos import bidiagonalise
from cuverie.llm.queries import whiten_embeddings
from cuverie.llm.whitening import fit_whitening, whiten

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_singular_values(singular_values, num_rows=200):
    rng = np.random.default_rng(len(singular_values))
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(singular_values))))[0]
        for size in (num_rows, len(singular_values))
    )
    return left * singular_values @ right.T


def bidiagonalise_matrix(matrix, num_components):
    def compute_products(vector):
        return np.square(matrix @ vector).sum(), matrix.T @ (matrix @ vector)

    return bidiagonalise(
        compute_products, matrix.shape[1], np.linalg.norm(matrix), num_components
    )


@pytest.mark.parametrize(
    ("values", "count"),
    [
        (np.linspace(1.1, 1, 40), 16),
        (np.logspace(0, -6, 16), 16),
        (np.ones(12), 5),
        ([5, 5, 5, 3, 3, 1, 1, 1, 1, 0.5], 4),
        ([4, 2, 1, *[0] * 30], 16),
        ([*np.linspace(2, 1, 20), *[0] * 44], 32),
        ([*np.linspace(1.05, 1, 63), 0], 64),
        ([0, 0, 0], 2),
    ],
    ids=[
        "flat",
        "steep",
        "all equal",
        "some equal",
        "low rank",
        "wide",
        "one dependent column",
        "zero",
    ],
)
def test_bidiagonalisation_recovers_largest_singular_values(values, count):
    matrix = make_matrix_with_singular_values(np.array(values, float))
    bidiagonal = bidiagonalise_matrix(matrix, count)
    singular_values, components = bidiagonal.leading(count)
    assert np.array_equal(bidiagonal.matrix, np.triu(np.tril(bidiagonal.matrix, 1)))
    assert bidiagonal.right @ bidiagonal.right.T == pytest.approx(
        np.eye(len(bidiagonal.right)), abs=1e-13
    )
    assert singular_values == pytest.approx(
        [value for value in values[:count] if value], rel=1e-9
    )
    whitened = matrix @ components.T / singular_values
    assert whitened.T @ whitened == pytest.approx(
        np.eye(len(singular_values)), abs=1e-8
    )


def test_decaying_spectrum_converges_in_far_fewer_steps_than_dimensions():
    singular_values = 1 / np.arange(1, 301)
    bidiagonal = bidiagonalise_matrix(
        make_matrix_with_singular_values(singular_values, 400), 8
    )
    assert len(bidiagonal.matrix) < 40 and bidiagonal.leading(8)[0] == pytest.approx(
        singular_values[:8], rel=1e-12
    )


def test_preserves_precision_with_large_mean_offset(spark):
    base_vectors = np.random.default_rng(0).integers(-9, 9, (300, 6)) * np.arange(1, 7)
    embeddings_df = spark.createDataFrame(
        [(row,) for row in (base_vectors + 1e12).tolist()], "embedding array<double>"
    )
    model = fit_whitening(embeddings_df, 4)
    variances, eigenvectors = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    assert model.deviations**2 == pytest.approx(variances[:1:-1], rel=1e-12)
    assert np.abs(model.components @ eigenvectors[:, :1:-1]) == pytest.approx(
        np.eye(4), abs=1e-11
    )
    assert model.explained == pytest.approx(
        variances[:1:-1] / variances.sum(), rel=1e-12
    )
    assert model.rows == 300 and model.identity_error < 1e-12


def test_handles_invalid_embeddings_and_column_name_collisions(spark):
    valid_embeddings = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    rows = [
        (None, vector, "mine", "mine")
        for vector in valid_embeddings + INVALID_EMBEDDINGS
    ]
    embeddings_df = spark.createDataFrame(
        rows, f"{EMBEDDINGS_SCHEMA}, whitened string, width string"
    )
    model = fit_whitening(embeddings_df)
    actual = whiten(embeddings_df, model).collect()
    assert (model.rows, len(model.components)) == (
        8,
        2,
    ) and model.explained == pytest.approx([0.5, 0.5])
    assert [row.whitened for row in actual[8:]] == [None] * len(
        INVALID_EMBEDDINGS
    ) and {row.width for row in actual} == {"mine"}
    assert np.cov(
        np.array([row.whitened for row in actual[:8]]).T, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_EMBEDDINGS[:5], [[0.1, 0.2]] * 3],
    ids=["no rows", "unusable", "one point"],
)
def test_returns_no_components_without_variance(vectors, spark, tmp_path):
    spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_tree_sum_aggregates_more_partitions_than_fan_in(spark):
    def count_and_sum(batches):
        return sum(
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert tree_sum_vectors(
        spark.range(100, numPartitions=10), count_and_sum, 10, fan_in=3
    ).tolist() == [100, 4950]


def test_query_matches_direct_eigendecomposition(spark, sample, tmp_path):
    sample_rows = (
        sample[1]
        .sql("SELECT vec_id, embedding[:24] FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    valid_rows = [
        *sample_rows,
        (10_000, sample_rows[0][1]),
        (10_001, [1e8] + sample_rows[1][1][1:]),
    ]
    invalid_rows = [
        (-index, vector)
        for index, vector in enumerate([*INVALID_EMBEDDINGS, [3e38] * 24], 1)
    ]
    for name, rows in {"plain": valid_rows[:-1], "outlier": valid_rows}.items():
        spark.createDataFrame(rows + invalid_rows, EMBEDDINGS_SCHEMA).write.parquet(
            str(tmp_path / name / "embeddings.parquet")
        )
    whitened_df = whiten_embeddings(spark, str(tmp_path / "plain"))
    assert whitened_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,"
        "identity_error:double>"
    )
    actual = whitened_df.orderBy("vec_id", "component").toPandas()
    points = np.floor(64 * np.array([vector for _, vector in valid_rows[:-1]])).astype(
        int
    )
    unique_points = np.unique(points, axis=0)
    variances, eigenvectors = (
        part[..., :-17:-1]
        for part in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    whitened = actual.whitened.to_numpy().reshape(-1, 16)
    assert whitened * np.sign((whitened * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-10
    )
    assert actual.vec_id[::16].tolist() == [
        vec_id for vec_id, _ in valid_rows[:-1]
    ] and set(actual.n) == {len(sample_rows)}
    assert (
        actual.deviation[::16].tolist()
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert actual.explained[:16].tolist() == pytest.approx(
        variances / unique_points.var(axis=0).sum(), rel=1e-12
    )
    assert (
        actual.component[:16].tolist() == list(range(1, 17))
        and actual.identity_error.max() < 1e-12
    )

    outlier_result = whiten_embeddings(spark, str(tmp_path / "outlier")).toPandas()
    assert (
        len(outlier_result) == 16 * len(valid_rows)
        and outlier_result.deviation.isna().all()
    )
    assert outlier_result.identity_error.max() < 1e-4
