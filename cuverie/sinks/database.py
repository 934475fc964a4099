"""JDBC sink for appending to database tables. The JDBC driver must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_to_database(
    df: DataFrame, jdbc_options: Mapping[str, str], table: str, num_partitions: int = 16
) -> None:
    """Insert rows in large batches, matching columns by name and creating the table if it does not exist.

    ``jdbc_options`` is passed to Spark's JDBC writer. Each partition commits independently, so unlike a Parquet load
    this write is not atomic. Use a staging table if partial writes are unacceptable.
    """
    df.write.save(
        format="jdbc",
        mode="append",
        dbtable=table,
        numPartitions=num_partitions,
        batchsize=10_000,
        **jdbc_options,
    )
