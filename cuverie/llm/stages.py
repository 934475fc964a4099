"""Checkpoint pipeline stages so that a run can resume from them and recover their row order."""

import hashlib
import re
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.folders import Folder
from cuverie.llm.columns import unpack_row


def load_or_compute_stage(
    spark: SparkSession,
    source: str,
    path: str,
    parameters: str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Read the stage at ``path``, first writing the result of ``compute`` unless it is cached for the same input.

    The input fingerprint covers ``parameters`` and the paths, sizes and modification times of the files at ``source``.
    A stage with a different fingerprint is replaced in the same way as an export.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    (source_fingerprint,) = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    marker = (
        "_made-from-"
        + hashlib.sha256(f"{source_fingerprint} {parameters}".encode()).hexdigest()[:32]
    )
    if not Folder(spark, f"{path}/{marker}").exists():
        with Folder(spark, path).new_content() as staging:
            compute().write.parquet(staging)
            Folder(spark, f"{staging}/{marker}").create()
    return spark.read.parquet(path)


def with_write_order_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index in the order Spark wrote the rows, which differs from the order it reads them.

    The rows are not shuffled. The driver collects one count per file, and it already holds the file listing. Rows not
    read directly from Parquet files are indexed in partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        part_id, row_index = metadata["file_name"], metadata["row_index"]
    except AnalysisException:
        part_id, row_index = F.spark_partition_id().cast(
            "string"
        ), F.monotonically_increasing_id() % (1 << 33)
    indexed_df = df.select(
        F.struct("*").alias("row"), part_id.alias("part"), row_index.alias("place")
    )
    part_counts = sorted(
        indexed_df.groupBy("part").count().collect(),
        key=lambda row: _part_file_sort_key(row.part),
    )
    offsets = list(accumulate((count for _, count in part_counts), initial=0))[:-1]
    part_ids = pa.array([row.part for row in part_counts], pa.string())
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"part": part_ids, "first": pa.array(offsets, pa.int64())})
    )
    return unpack_row(
        indexed_df.join(F.broadcast(offsets_df), "part"), **{index_col: "first + place"}
    )


def _part_file_sort_key(file_name: str) -> list[int]:
    """Parse the task number and per-task file number from a name like ``part-00007-<job>-c002.snappy.parquet``."""
    return [
        int(task_number or file_number)
        for task_number, file_number in re.findall(
            r"^(?:part-)?([0-9]+)|[-.]c([0-9]+)\.", file_name
        )
    ]
