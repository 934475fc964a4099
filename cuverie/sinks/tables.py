"""Parquet tables that stay consistent when a job is interrupted or rerun. Each table supports one writer at a time."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuverie.folders import (
    FULL_LOAD_TAG,
    SINCE_TAG_PREFIX,
    Folder,
    Load,
    NothingToPublish,
    PlainParquetFolder,
)
from cuverie.functions.sql import named
from cuverie.operators.groups import semi_join, latest_per_group, lookup_join
from cuverie.schemas import INT, record
from cuverie.sinks.exports import export, read_export
from cuverie.workspace import materialize_with_metrics

# Tags a load whose ids may be lower than those of earlier loads.
OWN_IDS_TAG = "own-ids"

_MAX_BROADCAST_KEYS = 2_000_000

# Keyed tables use small Parquet row groups and pages for finer-grained data skipping.
_NUM_BUCKETS = 1 << 14
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.row.count.limit": 2048,
}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``. Missing columns become null; unknown ones raise an error."""
    input_columns = rows.columns
    if unknown_columns := [name for name in input_columns if name not in schema.names]:
        raise ValueError(f"the table has no columns named {', '.join(unknown_columns)}")
    column_exprs = {
        field.name: f"`{field.name}`" if field.name in input_columns else "NULL"
        for field in schema
    }
    return rows.selectExpr(
        *(
            f"cast({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def anti_join_on_key(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer ``key`` is not in ``existing_df``.

    Keys are compared on their own, so wide rows are shuffled only if the range of new keys contains too many existing
    keys to broadcast. Keys increase in arrival order, so range filters let Parquet statistics skip most historical data
    on both sides.
    """
    min_key, max_key = rows.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return rows
    existing_keys_df = existing_df.where(
        f"{key} BETWEEN {min_key} AND {max_key}"
    ).selectExpr(key, "false AS offered")
    grouped_keys = (
        rows.selectExpr(key, "true AS offered").union(existing_keys_df).groupBy(key)
    )
    incoming_keys_df, metrics = materialize_with_metrics(
        grouped_keys.agg(
            *named(offered="bool_or(offered)", new="bool_and(offered)")
        ).where("offered"),
        low=f"min(if(new, {key}, NULL))",
        high=f"max(if(new, {key}, NULL))",
        repeats="count_if(NOT new)",
    )
    if metrics["low"] is None:
        return rows.limit(0)
    if not metrics["repeats"]:
        return rows
    in_new_key_range = f"{key} BETWEEN {metrics['low']} AND {metrics['high']}"
    duplicate_keys_df = incoming_keys_df.where(
        f"NOT new AND {in_new_key_range}"
    ).select(key)
    if (
        metrics["repeats"] <= _MAX_BROADCAST_KEYS
        or duplicate_keys_df.count() <= _MAX_BROADCAST_KEYS
    ):
        duplicate_keys_df = F.broadcast(duplicate_keys_df)
    return lookup_join(
        rows.where(in_new_key_range), duplicate_keys_df, [key], "left_anti"
    )


class Table:
    """A table written in atomic loads. It is created by its first load, which may be empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self.folder.loads())

    def create_if_missing(self) -> None:
        if not self.exists():
            self.append(self.read())

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later loads."""
        return self._rows_at(*self.folder.current_paths())

    def append(self, rows: DataFrame, tag: str = "", **attachments: DataFrame) -> None:
        """Append the rows as a single load. An empty load is skipped if the table already exists.

        Attachments are auxiliary DataFrames committed with the load but hidden from the table's readers. Every load
        of a table must use the same attachment names.
        """
        self._publish(
            conform_to_schema(rows, self.schema),
            tag,
            attachments,
            optional=self.exists(),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a single full load, archiving previous loads in ``<path>_replaced``."""
        if isinstance(self.folder, PlainParquetFolder):
            raise ValueError(
                f"{self.folder.path} is an ordinary folder, which can only be extended"
            )
        previous_loads = self.folder.loads()
        self._publish(conform_to_schema(rows, self.schema), FULL_LOAD_TAG, {})
        for load in previous_loads:
            Folder(self.spark, load.path).retire_to(f"{self.folder.path}_replaced")

    def attached(
        self, name: str, schema: StructType, loads: Sequence[Load] = ()
    ) -> DataFrame:
        """Read the named attachment from the given loads, or from all current loads by default."""
        paths = [
            f"{load.path}/_attached/{name}"
            for load in loads or self.folder.current_loads()
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def has_load(self, tag: str) -> bool:
        return any(load.tag == tag for load in self.folder.loads())

    def next_id(self) -> int:
        """Return the maximum ``id`` plus one. The latest non-empty load suffices, unless it supplied its own ids."""
        for load in reversed(self.folder.current_loads()):
            rows = self.read() if load.tag == OWN_IDS_TAG else self._rows_at(load.path)
            (max_id,) = rows.selectExpr("max(id)").first()
            if max_id is not None:
                return max_id + 1
        return 1

    def with_new_ids(self, rows: DataFrame) -> DataFrame:
        """Assign each row an ``id`` above the existing ones. Each partition uses its own range, so ids have gaps."""
        return rows.withColumn(
            "id", F.expr(f"{self.next_id()}L + monotonically_increasing_id()")
        )

    def _rows_at(self, *paths: str) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0).drop("id"), self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _publish(
        self,
        rows: DataFrame,
        tag: str,
        attachments: Mapping[str, DataFrame],
        optional: bool = False,
        **options: int,
    ) -> None:
        observation = Observation()
        with self.folder.new_load(tag) as path:
            observed_df = (
                rows.observe(observation, *named(size="count(*)")) if optional else rows
            )
            observed_df.write.options(**options).parquet(path)
            if optional and not observation.get["size"]:
                raise NothingToPublish
            for name, attachment_df in attachments.items():
                attachment_df.write.parquet(f"{path}/_attached/{name}")


class KeyedTable(Table):
    """A merge-on-read table with one current row per key. Upserts write only changed rows, and reads keep the latest.

    Files are sorted by the key's hash bucket, so a batch lookup skips data outside its buckets. A batch of more than
    about 10,000 keys hits most buckets and falls back to a full scan. Once there are ``most_loads`` loads, the most
    recent are compacted into one, along with any older load that is no larger than all later loads combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        most_loads: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.most_loads = most_loads
        typed_keys = ", ".join(
            f"cast({key} AS {schema[key].dataType.simpleString()})" for key in keys
        )
        self._bucket = f"int(pmod(xxhash64({typed_keys}), {_NUM_BUCKETS})) AS _bucket"

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        return self._newest(self.folder.current_loads(), keys_df)

    def upsert(self, rows: DataFrame, tag: str = "", **attachments: DataFrame) -> None:
        """Insert or replace one row per key, with attachments as in ``append``."""
        if len(loads := self.folder.current_loads()) >= self.most_loads:
            sizes = [Folder(self.spark, load.path).size() for load in loads]
            candidate_indices = [
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ]
            loads_to_compact = loads[min(candidate_indices, default=-2) :]
            merged_attachments = {
                name: self.attached(name, df.schema, loads_to_compact)
                for name, df in attachments.items()
            }
            self._publish_sorted(
                self._newest(loads_to_compact),
                f"{SINCE_TAG_PREFIX}{loads_to_compact[0].first_number}",
                merged_attachments,
            )
        self._publish_sorted(rows, tag, attachments)

    def combined(self, versions_df: DataFrame) -> DataFrame:
        """Merge row versions from multiple loads into the current row for each key."""
        return latest_per_group(versions_df, self.keys, ["_load"])

    def _publish_sorted(
        self, rows: DataFrame, tag: str, attachments: Mapping[str, DataFrame]
    ) -> None:
        bucketed_df = (
            conform_to_schema(rows, self.schema)
            .selectExpr("*", self._bucket)
            .hint("rebalance", "_bucket")
        )
        self._publish(
            bucketed_df.sortWithinPartitions("_bucket"),
            tag,
            attachments,
            **_DATA_SKIPPING_OPTIONS,
        )

    def _newest(
        self, loads: Sequence[Load], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not loads:
            return self._rows_at()
        reader = self.spark.read.schema(record(self.schema, _bucket=INT))
        load_dfs = (
            reader.parquet(load.path).selectExpr("*", f"{load.number} AS _load")
            for load in loads
        )
        rows = reduce(DataFrame.union, load_dfs)
        if keys_df is not None:
            (buckets,) = (
                keys_df.selectExpr(self._bucket).agg(F.collect_set("_bucket")).first()
            )
            if len(buckets) < _NUM_BUCKETS // 2:
                # Read rows with a null bucket separately, since an OR would disable Parquet dictionary filtering.
                bucket_filter = f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
                rows = rows.where(bucket_filter).union(rows.where("_bucket IS NULL"))
            rows = semi_join(rows, keys_df, self.keys)
        return (self.combined(rows) if len(loads) > 1 else rows).selectExpr(
            *self.schema.names
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the plain Parquet directory at ``path`` and return a DataFrame that reads the written rows."""
    return read_export(
        rows.sparkSession, export(rows, path, "parquet"), rows.schema, "parquet"
    )
