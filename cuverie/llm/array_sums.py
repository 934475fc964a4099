"""Tree aggregation of fixed-shape arrays, one per partition, without sending them all to a single node."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_CELLS_PER_BLOCK = 1 << 17
_TASKS_PER_GROUP = 512
_BLOCK_SCHEMA = "block long, task long, width long, cells binary"


def sum_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum the integer arrays that ``partition_fn`` returns for each partition; return zeros if there are no rows.

    The arrays are split into blocks and summed in two stages across the cluster, so only the total is collected.
    Integer addition makes the total independent of the order in which blocks arrive. Each block is serialized with the
    narrowest dtype that fits its values.
    """
    size = int(np.prod(shape))

    def encode_block(block_id: int, task_id: int, values: np.ndarray) -> pa.RecordBatch:
        width = np.min_scalar_type(min(int(values.min()), ~int(values.max()))).itemsize
        compressed = pa.compress(values.astype(f"i{width}"), "zstd", asbytes=True)
        return pa.record_batch(
            {
                "block": [block_id],
                "task": [task_id],
                "width": [width],
                "cells": [compressed],
            }
        )

    def decode_block(row: Row | dict) -> np.ndarray:
        count = min(_CELLS_PER_BLOCK, size - row["block"] * _CELLS_PER_BLOCK)
        width = row["width"]
        return np.frombuffer(
            pa.decompress(row["cells"], width * count, "zstd"), f"i{width}"
        ).astype(np.int64)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            values = partition_fn(chain([first], batches)).ravel()
            task_id = TaskContext.get().partitionId()
            for block_id, start in enumerate(range(0, size, _CELLS_PER_BLOCK)):
                yield encode_block(
                    block_id, task_id, values[start : start + _CELLS_PER_BLOCK]
                )

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield encode_block(
            key[0].as_py(),
            0,
            sum(decode_block(row) for batch in batches for row in batch.to_pylist()),
        )

    groups = df.mapInArrow(map_partition, _BLOCK_SCHEMA).groupBy(
        "block", F.expr(f"task div {_TASKS_PER_GROUP}")
    )
    totals = (
        groups.applyInArrow(sum_blocks, _BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
        .collect()
    )
    if not totals:
        return np.zeros(shape, np.int64)
    return np.concatenate([decode_block(row) for row in sorted(totals)]).reshape(shape)


def tree_sum_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    num_tasks: int,
    fan_in: int = 256,
) -> np.ndarray:
    """Sum the short float64 vectors that ``partition_fn`` returns for each of at most ``num_tasks`` partitions.

    Vectors are reduced ``fan_in`` at a time until at most that many remain to collect. They are always added in
    partition order, so task retries cannot change the floating-point rounding. ``df`` must not be empty.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            vector = pa.array(
                [np.ravel(partition_fn(chain([first], batches)))],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "cells": vector}
            )

    sums = df.mapInArrow(map_partition, "task long, cells array<double>")
    while num_tasks > fan_in:
        groups = sums.groupBy(F.expr(f"task div {fan_in} AS parent"))
        groups = groups.agg(
            F.expr("sort_array(collect_list(struct(task, cells))).cells AS parts")
        )
        total = "aggregate(slice(parts, 2, size(parts)), parts[0], (sum, part) -> zip_with(sum, part, (a, b) -> a + b))"
        sums, num_tasks = groups.selectExpr("parent AS task", f"{total} AS cells"), -(
            -num_tasks // fan_in
        )
    return np.sum([vector for _, vector in sorted(sums.collect())], axis=0)
