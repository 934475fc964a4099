"""Shared storage and checkpointing for intermediate results that must survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from cuverie.functions.sql import named


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for expensive stages.

    A cluster may scale up, so outside local mode this is at least ``spark.sql.shuffle.partitions``.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cuverie-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/cuverie-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, *named(**aggregates)))
    return checkpointed_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = materialize_with_metrics(df, rows_seen="count(*)")
    return checkpointed_df, metrics["rows_seen"]
