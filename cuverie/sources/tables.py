"""Batch and streaming readers for Parquet tables with declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cuverie.folders import Folder
from cuverie.schemas import BYTES, INSTANT, LONG, TABLE_SCHEMAS, TEXT, record

# Typical size of a Parquet row group, which Spark cannot split.
_ROW_GROUP_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    verify: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from a Parquet file, directory or table made up of loads.

    ``verify`` raises if a column is missing, instead of reading it as nulls. ``spread`` is for jobs with expensive
    per-row work: it repartitions a table that is too small for Spark to split, and leaves larger ones unshuffled.
    """
    folder = Folder(spark, path)
    paths = folder.current_paths() or [folder.path]
    if verify:
        actual_columns = spark.read.parquet(*paths).columns
        if missing := [name for name in schema.names if name not in actual_columns]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    df = spark.read.schema(schema).parquet(*paths).to(schema)
    return _repartition_if_underutilized(df, folder) if spread else df


def _repartition_if_underutilized(df: DataFrame, folder: Folder) -> DataFrame:
    """Repartition across the available cores if the table scan would use no more than half of them."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if folder.entry_count() >= num_cores:
        return df
    size_bytes = folder.size()
    if not 2 * _MIN_BYTES_PER_TASK <= size_bytes <= num_cores * _ROW_GROUP_BYTES:
        return df
    active_tasks = size_bytes / _MIN_SPLIT_BYTES
    if 2 * active_tasks > num_cores:
        active_tasks = df.selectExpr("spark_partition_id()").distinct().count()
    return (
        df
        if 2 * active_tasks > num_cores
        else df.repartition(min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))
    )


def load(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a standard input table from ``data_dir``."""
    return read_table(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], spread=spread
    )


def read_stream(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream a standard input table from Parquet files arriving anywhere under ``inbox``."""
    return _read_inbox_stream(spark, inbox, TABLE_SCHEMAS[name])


def read_table_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *optional_fields: StructField,
) -> DataFrame:
    """Stream selected columns of a Parquet table: all existing rows in the first batch, then any appended rows.

    Superseded loads are read too. ``optional_fields`` are null for files that lack them.
    """
    inferred_schema = (
        spark.read.parquet(path, recursiveFileLookup=True).select(*columns).schema
    )
    return _read_inbox_stream(
        spark, path, StructType([*inferred_schema, *optional_fields])
    )


def read_file_metadata_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of files arriving under ``inbox``, without opening them.

    Files are assigned to tasks by size.
    """
    binary_file_schema = record(
        path=TEXT, modificationTime=INSTANT, length=LONG, content=BYTES
    )
    return _read_inbox_stream(spark, inbox, binary_file_schema, "binaryFile").select(
        "path", "length"
    )


def _read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(file_format)
    # By default Spark ignores files a week older than the newest one seen, which would drop late-arriving data.
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(inbox)
