"""JDBC source for reading database tables. The JDBC driver must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    partition_column: str = "id",
    num_partitions: int = 16,
) -> DataFrame:
    """Read a table over parallel JDBC connections, range-partitioned on the integer ``partition_column``.

    ``jdbc_options`` holds Spark's JDBC options, such as ``url``, ``user`` and ``password``. Subsequent filters and
    column projections are pushed down to the database.
    """

    def read_jdbc(**options) -> DataFrame:
        return spark.read.load(format="jdbc", **jdbc_options, **options)

    lower_bound, upper_bound = read_jdbc(
        query=f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}"
    ).first()
    if lower_bound is None:
        return read_jdbc(dbtable=table)
    return read_jdbc(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        fetchsize=10_000,
    )
