"""Tables registered in the session catalog for querying by name. Each table supports one writer at a time."""

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuverie.folders import Folder
from cuverie.functions.sql import literal
from cuverie.sinks.tables import conform_to_schema
from cuverie.workspace import get_parallelism

_BUCKETS_TAG = "buckets-"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist. ``location`` defaults to the session's warehouse directory."""
    location_clause = (
        f"LOCATION {_location_literal(spark, location)}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
    )


class NamedTable:
    """A Parquet catalog table ``database.name``. It is created if missing, and a schema mismatch raises an error.

    If ``key`` is set, files are bucketed and sorted by that column, so joins and aggregations on it don't shuffle the
    table. ``buckets`` defaults to the session's parallelism; choose enough for the table's expected size.

    Data is stored under ``<name>.versions`` in the database directory, and the catalog points to the latest version.
    A session that starts with an empty catalog therefore recovers the existing data by opening the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        schema: StructType,
        key: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self._database = _quote_identifier(database)
        self.name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
        database_info = dict(spark.sql(f"DESCRIBE DATABASE {self._database}").collect())
        self._versions = Folder(
            spark, f"{unquote(database_info['Location'])}/{name.lower()}.versions"
        )
        versions = self._versions.loads()
        self._buckets = (
            int(versions[-1].tag.removeprefix(_BUCKETS_TAG))
            if versions
            else buckets or get_parallelism(spark)
        )
        if not spark.catalog.tableExists(self.name):
            self._create()
        elif (existing_columns := _columns(self.read().schema)) != _columns(schema):
            raise ValueError(
                f"{database}.{name} has the columns {', '.join(existing_columns)}, not {', '.join(_columns(schema))}"
            )

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return rows whose integer key is not in the table.

        Only existing keys within the input's key range are read, and they are not shuffled.
        """
        min_key, max_key = df.selectExpr(
            f"coalesce(min({self.key}), 0)", f"coalesce(max({self.key}), 0)"
        ).first()
        existing_keys_df = (
            self.read()
            .where(f"{self.key} BETWEEN {min_key} AND {max_key}")
            .select(self.key)
        )
        return df.repartition(self._buckets, self.key).join(
            existing_keys_df.hint("merge"), self.key, "left_anti"
        )

    def append_new(self, df: DataFrame) -> None:
        """Idempotently insert rows with new keys. Retrying an interrupted load adds only the missing rows.

        Columns are matched by name as in ``conform_to_schema``. Keys are compared first, so a replayed load reads and
        shuffles only the key column. Otherwise a single shuffle of the rows serves both the anti-join and bucketing.
        """
        df = conform_to_schema(df, self.schema)
        if not self.lacking(df.select(self.key)).isEmpty():
            self.lacking(df).select(self.schema.names).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Write a new version and switch the table to it atomically, so readers never see a mix of old and new rows.

        Previous versions are retained on disk so that in-flight queries can finish.
        """
        df = conform_to_schema(df, self.schema)
        staging_table = f"{self._database}.staging_{uuid.uuid4().hex}"
        if self.key:
            # Unlike repartition, rebalance lets multiple tasks write a hot key's bucket.
            bucketed_df = df.selectExpr(
                "*", f"pmod(hash({self.key}), {self._buckets}) AS _bucket"
            )
            df = bucketed_df.hint("rebalance", "_bucket").drop("_bucket")
        with self._versions.new_load(f"{_BUCKETS_TAG}{self._buckets}") as staging_path:
            self.spark.sql(
                f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {_location_literal(self.spark, staging_path)}"
            )
            try:
                df.write.insertInto(staging_table)
            finally:
                self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {self._newest()}")
        self.spark.catalog.refreshTable(self.name)

    def compact(self) -> bool:
        """Compact the files that loads add to each bucket into a new version, and return whether compaction ran.

        Until then, a join on the key opens every file in a bucket. Tables not created by this class are skipped.
        """
        if not self._versions.loads() or len(self.read().inputFiles()) <= self._buckets:
            return False
        self.replace(self.read())
        return True

    def _create(self) -> None:
        if not self._versions.loads():
            with self._versions.new_load(
                f"{_BUCKETS_TAG}{self._buckets}"
            ) as staging_path:
                Folder(self.spark, staging_path).create()
        bucket_clause = (
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self._buckets} BUCKETS"
            if self.key
            else ""
        )
        definition = f"({', '.join(_columns(self.schema))}) USING parquet {bucket_clause} LOCATION {self._newest()}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def _newest(self) -> str:
        return _location_literal(self.spark, self._versions.loads()[-1].path)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"a database or table is named with letters, digits and underscores, unlike {name!r}"
        )
    return f"`{name}`"


def _location_literal(spark: SparkSession, path: str) -> str:
    return literal(Folder(spark, path).full_path())


def _columns(schema: StructType) -> Sequence[str]:
    return [
        f"`{field.name.lower()}` {field.dataType.simpleString()}" for field in schema
    ]
