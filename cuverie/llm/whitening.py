"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The vectors are materialized once, as dense blocks in shared storage. Each bidiagonalisation step is one pass over those
blocks with no row shuffle: a task centres its rows, multiplies them, and returns a single vector. The covariance matrix
is never built, and driver memory does not grow with the row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import named
from cuverie.llm import batches
from cuverie.llm.array_sums import tree_sum_vectors
from cuverie.llm.lanczos import bidiagonalise
from cuverie.workspace import materialize

_BLOCK_BYTES, _TASK_BYTES = 1 << 20, 16 << 20


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on ``rows`` vectors. ``components`` are unit rows by descending standard ``deviations``.

    The mean is ``origin + offset``. The two terms are subtracted separately to preserve precision for vectors far from
    zero. ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (
            (vectors - self.origin - self.offset) @ self.components.T / self.deviations
        )


def filter_valid_vectors(
    df: DataFrame, vector_col: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return the rows with all-finite vectors of the most common length, and that length. Ties go to the longest."""
    all_finite = f"forall(`{vector_col}`, entry -> entry IS NOT NULL AND abs(double(entry)) < double('Infinity'))"
    df = df.where(f"size(`{vector_col}`) > 0 AND {all_finite}")
    width_counts = df.groupBy(*named(width=f"size(`{vector_col}`)")).agg(
        *named(vectors="count(*)")
    )
    (width,) = width_counts.selectExpr(
        "coalesce(max_by(width, (vectors, width)), 0)"
    ).first()
    return df.where(f"size(`{vector_col}`) = {width}"), width


def fit_whitening(
    df: DataFrame, num_components: int = 16, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components of the rows that pass ``filter_valid_vectors``, using population covariance.

    Duplicate vectors are all counted. Zero-variance directions cannot be whitened, so rank-deficient input yields fewer
    components, and a single vector or empty input yields none. Components with equal variance get arbitrary orthogonal
    directions. Each component's sign is chosen so its largest-magnitude entry is positive. Other columns are ignored.
    """
    df, width = filter_valid_vectors(df, vector_col)
    if not width:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0
        )
    blocks = _BlockMatrix(
        df.selectExpr(f"cast(`{vector_col}` AS array<double>)"), width
    )
    origin = blocks.total(lambda block: block.sum(axis=0)) / blocks.rows
    offset = blocks.total(lambda block: (block - origin).sum(axis=0)) / blocks.rows

    def sum_over_centred(block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return blocks.total(lambda block: block_fn(block - origin - offset))

    def compute_products(right_vector: np.ndarray) -> tuple[float, np.ndarray]:
        def multiply(centred: np.ndarray) -> np.ndarray:
            left_vector = centred @ right_vector
            return np.append(left_vector @ centred, left_vector @ left_vector)

        sums = sum_over_centred(multiply)
        return sums[-1], sums[:-1]

    (sum_squares,) = sum_over_centred(lambda centred: np.square(centred).sum())
    singular_values, axes = bidiagonalise(
        compute_products, width, math.sqrt(sum_squares), num_components
    ).leading(num_components)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]

    def compute_covariance(centred: np.ndarray) -> np.ndarray:
        whitened = centred @ axes.T / singular_values
        return whitened.T @ whitened

    identity_error = np.abs(
        sum_over_centred(compute_covariance) - np.eye(len(axes)).ravel()
    ).max(initial=0)
    std_devs = singular_values / math.sqrt(blocks.rows)
    return WhiteningModel(
        blocks.rows,
        origin,
        offset,
        axes,
        std_devs,
        sum_squares / blocks.rows,
        float(identity_error),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one entry per component. All rows are kept, and no shuffle is required.

    The result is null if the vector is null or empty, has a null or non-finite entry, or doesn't match the model's
    dimension. Other columns pass through, except that an existing ``whitened`` column is replaced.
    """
    width = len(model.origin)

    def whiten_batch(vectors: pa.Array) -> pa.Array:
        row_indices = np.flatnonzero(
            pc.list_value_length(vectors).fill_null(0).to_numpy() == (width or -1)
        )
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(row_indices), width)
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid = np.zeros(len(vectors), bool)
        is_valid[row_indices[is_finite]] = True
        offsets = batches.counts_to_offsets(is_valid * len(model.components))
        return pa.ListArray.from_arrays(
            offsets, model.apply(matrix[is_finite]).ravel(), mask=pa.array(~is_valid)
        )

    whiten_udf = F.arrow_udf(whiten_batch, "array<double>").asNondeterministic()
    return df.withColumn(
        "whitened", whiten_udf(F.expr(f"cast(`{vector_col}` AS array<double>)"))
    )


class _BlockMatrix:
    """A matrix in shared storage, with rows packed into binary blocks that tasks read without conversion."""

    def __init__(self, vectors: DataFrame, width: int):
        rows_per_block = max(1, _BLOCK_BYTES // (8 * width))

        def pack_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                matrix = batch[0].flatten().to_numpy().reshape(-1, width)
                for start in range(0, len(matrix), rows_per_block):
                    yield pa.record_batch(
                        {"block": [matrix[start : start + rows_per_block].tobytes()]}
                    )

        blocks_df = materialize(vectors.mapInArrow(pack_blocks, "block binary"))
        block_sizes = blocks_df.selectExpr(
            "octet_length(block) AS size", "spark_partition_id() AS task"
        )
        total_bytes, num_partitions = block_sizes.selectExpr(
            "sum(size)", "max(task) + 1"
        ).first()
        self._width = width
        self.rows = total_bytes // (8 * width)
        self._tasks = min(num_partitions, math.ceil(total_bytes / _TASK_BYTES))
        self._stored = blocks_df.coalesce(self._tasks)

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to each block and return the flattened sum of the results."""
        width = self._width

        def sum_partition(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            blocks = (
                np.frombuffer(block.as_buffer()).reshape(-1, width)
                for batch in record_batches
                for block in batch["block"]
            )
            return sum(map(block_fn, blocks))

        return tree_sum_vectors(self._stored, sum_partition, self._tasks)
