"""Stateful per-key streaming operators backed by Spark's state store.

A micro-batch touches only the state of its own keys, so its cost doesn't grow with the history, and state is restored
from the checkpoint on restart. Rows are pre-aggregated within each task, so even a hot key with a third of the batch
sends only a few rows to the state store. Keys never expire. Results are intended for the ``update`` output mode.
"""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cuverie.functions.sql import named
from cuverie.operators.groups import earliest_per_group
from cuverie.schemas import BYTES, record

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Merges two partial aggregates, each a tuple of a row's non-key values. Must be commutative and associative.
CombineFn = Callable[[tuple, tuple], tuple]


def first_per_key(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    seen_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Emit each key's first row by ``order_by`` from the first batch containing the key. Later batches never update it.

    State holds one row per key. The key and ``order_by`` columns must not be null. ``seen_keys_df`` is a second stream
    of keys to treat as already emitted, starting from the batch they arrive in. They are added to the state once, and
    its null keys are ignored.
    """
    value_columns = [name for name in stream.columns if name not in (key, *order_by)]
    df = stream.select(key, *named(_new="true"), *order_by, *value_columns)
    if seen_keys_df is not None:
        suppressed_keys_df = seen_keys_df.selectExpr(
            f"cast({key} AS {df.schema[key].dataType.simpleString()})", "false AS _new"
        )
        df = df.unionByName(
            suppressed_keys_df.where(f"{key} IS NOT NULL"), allowMissingColumns=True
        )
    # dropDuplicates alone would keep an arbitrary row, and the aggregation alone would re-emit a key in later batches.
    return (
        earliest_per_group(df, [key], ["_new", *order_by])
        .dropDuplicates([key])
        .where("_new")
        .drop("_new")
    )


def top_k_values(column: str, k: int) -> Column:
    """Aggregate a column's ``k`` largest values in descending order, keeping duplicates and ignoring nulls.

    The buffer never exceeds ``k`` values. Spark 4.1 has this function for its pandas API but doesn't expose it in SQL.
    """
    return InternalFunction.collect_top_k(F.col(column), k, False)


def aggregate_per_key(
    partials_df: DataFrame, combine: CombineFn | Sequence[Column]
) -> DataFrame:
    """Return the running aggregate for each key in a micro-batch. The first column is the key.

    Prefer passing ``combine`` as a list of aggregate expressions, which run in the JVM. A function is called in Python
    for every key and does not support nulls. Spark builds a pandas Series per column per key, so in that case the
    partial aggregates are serialized into a single column for the stateful operator.
    """
    if not callable(combine):
        return partials_df.groupBy(partials_df.columns[0]).agg(*combine)
    schema = partials_df.schema
    packed_schema = record(_packed=BYTES)
    keyed_schema = record(schema[:1], packed_schema)
    arrow_schema = to_arrow_schema(schema)
    arrow_keyed_schema = to_arrow_schema(keyed_schema)
    packed_columns = pd.Index(packed_schema.names)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            acc_by_key = {}
            for key, *values in zip(*(column.to_pylist() for column in batch.columns)):
                acc_by_key[key] = (
                    combine(acc_by_key[key], tuple(values))
                    if key in acc_by_key
                    else tuple(values)
                )
            yield pa.record_batch(
                [list(acc_by_key), list(map(pickle.dumps, acc_by_key.values()))],
                arrow_keyed_schema,
            )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        batch_total = reduce(
            combine,
            (
                pickle.loads(serialized)
                for pdf in pdfs
                for _, serialized in pdf.to_numpy(object)
            ),
        )
        total = combine(state.get, batch_total) if state.exists else batch_total
        state.update(total)
        yield pd.DataFrame(
            np.array([[pickle.dumps(key + total)]], object),
            columns=packed_columns,
            dtype=object,
        )

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                list(zip(*map(pickle.loads, batch[0].to_pylist()))), arrow_schema
            )

    grouped = partials_df.mapInArrow(pre_aggregate, keyed_schema).groupBy(
        schema.names[0]
    )
    totals_df = grouped.applyInPandasWithState(
        update_state, packed_schema, schema[1:], "update", GroupStateTimeout.NoTimeout
    )
    return totals_df.mapInArrow(deserialize, schema)
