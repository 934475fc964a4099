"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from cuverie.folders import Folder
from cuverie.operators.ordered import build_key_range_filters
from cuverie.sinks.loading import set_aside
from cuverie.sinks.tables import Table
from cuverie.sources.tables import load, read_stream, read_table_stream
from cuverie.workspace import (
    materialize_with_metrics,
    resolve_output_dir,
    get_parallelism,
)

_BATCH_TAG_PREFIX = "batch-"
_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Threads share the session config, so one must not save another's temporary overrides as the values to restore.
_SPARK_CONF_LOCK = RLock()

# Use small row groups for replayed files so that even a batch of few files is read by many tasks.
_ROW_GROUP_BYTES = 2 << 20


def start(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    table_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_fn``, with a tag that is stable across restarts.

    The checkpoint is stored in ``<table_path>_checkpoint``. The query processes the available data and stops, unless
    ``every`` sets a trigger interval, such as ``"1 minute"``, at which to keep polling.
    """
    table_dir, checkpoint_dir = (
        Folder(stream.sparkSession, path)
        for path in (table_path, f"{table_path}_checkpoint")
    )
    if not checkpoint_dir.exists() and any(
        existing_load.tag.startswith(_BATCH_TAG_PREFIX)
        for existing_load in table_dir.loads()
    ):
        raise ValueError(
            f"{checkpoint_dir.path} is gone, so new batches would be taken for those that {table_dir.path} holds"
        )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir.path
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_fn(batch_df, f"{_BATCH_TAG_PREFIX}{batch_id}")
    ).start()


def start_stateful_query(
    changes_df: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, str], None],
    every: str | None = None,
    quarantine_path: str | None = None,
) -> StreamingQuery:
    """Start a stateful query that writes each micro-batch of changes to ``table`` exactly once, using ``write_fn``.

    If ``quarantine_path`` is set, ``changes_df`` must have a ``refused`` struct column. Where it is not null, the
    struct is written to the quarantine instead, keyed by its first field.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if quarantine_path:
            batch_df, metrics = materialize_with_metrics(
                batch_df, refused="count(refused)"
            )
            if metrics["refused"]:
                rejected_df = batch_df.where("refused IS NOT NULL").select("refused.*")
                set_aside(rejected_df, quarantine_path, rejected_df.columns[0])
            batch_df = batch_df.where("refused IS NULL")
        write_fn(batch_df.select(table.schema.names), tag)

    with state_on_disk(changes_df.sparkSession):
        return start(
            changes_df,
            make_idempotent_writer(table, write_batch),
            table.folder.path,
            every,
        )


def read_bootstrap_stream(
    table: Table,
    bootstrap_path: str,
    columns: Sequence[str],
    *optional_fields: StructField,
) -> DataFrame:
    """Stream the Parquet table at ``bootstrap_path`` to seed the state of the query that maintains ``table``.

    This lets a query continue from a backfill or recover from a lost checkpoint. Each file is read once. The bootstrap
    table is one of the checkpoint's sources, so it must be passed on every start or never.
    """
    source, target = (
        f"{folder.full_path()}/"
        for folder in (Folder(table.spark, bootstrap_path), table.folder)
    )
    if target.startswith(source) or source.startswith(target):
        raise ValueError(
            f"a stream would read its own output from {bootstrap_path}; let it keep a new table elsewhere"
        )
    return read_table_stream(table.spark, bootstrap_path, columns, *optional_fields)


def make_idempotent_writer(
    table: Table, write_fn: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, str], None]:
    """Wrap ``write_fn``, which adds one load with the batch's tag to ``table``, so a retried batch writes nothing."""

    def write_once(batch_df: DataFrame, tag: str) -> None:
        if table.has_load(tag):
            # The batch must still be executed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_fn(batch_df, tag)

    return write_once


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, so state can exceed memory. Restore the config on exit."""
    overrides = {
        "spark.sql.shuffle.partitions": get_parallelism(spark),
        "spark.sql.streaming.stateStore.providerClass": _STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Otherwise every state store preallocates megabytes of local disk, however little it holds.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    with _SPARK_CONF_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    num_batches: int,
) -> None:
    """Backfill a streaming job from stored tables, split into ``num_batches`` consecutive id ranges.

    ``start_query`` takes one stream per table. The query is restarted for each batch and resumes from its checkpoint.
    """
    output_dir = resolve_output_dir(spark)
    for name in table_names:
        df = load(spark, data_dir, name, spread=True)
        range_filters = build_key_range_filters(df, df.columns[0], num_batches)
        batch_index_expr = (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {batch_index}"
                for batch_index, condition in enumerate(range_filters)
            )
            + " END"
        )
        writer = df.selectExpr("*", f"{batch_index_expr} AS delivery").write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(f"{output_dir}/waiting/{name}", partitionBy="delivery")
        Folder(spark, f"{output_dir}/inbox/{name}").create()
    streams = [
        read_stream(spark, f"{output_dir}/inbox/{name}", name) for name in table_names
    ]
    for batch_index in range(num_batches):
        for name in table_names:
            staging_dir = Folder(
                spark, f"{output_dir}/waiting/{name}/delivery={batch_index}"
            )
            if staging_dir.exists():
                staging_dir.rename(f"{output_dir}/inbox/{name}/{batch_index}")
        start_query(*streams).awaitTermination()
