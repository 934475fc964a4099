"""Exactly-once loading, with a quarantine table for rejected rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuverie.folders import NothingToPublish, PlainParquetFolder
from cuverie.functions.sql import to_columns, literal, named, case_when
from cuverie.schemas import MAX_CHARS, TEXT, record
from cuverie.sinks.tables import Table, conform_to_schema, anti_join_on_key
from cuverie.workspace import materialize

# Maximum key range for deriving ids by offsetting source keys. A wider range would exhaust the id space too quickly.
_MAX_KEY_SPAN = 1 << 44


def length_violation_reason(columns: Iterable[str]) -> str:
    """Build a SQL expression listing the columns that exceed the length limit, or null if none do."""
    length_checks = ", ".join(
        f"CASE WHEN octet_length({column}) > {MAX_CHARS} AND length({column}) > {MAX_CHARS} THEN '{column}' END"
        for column in columns
    )
    return f"concat('over {MAX_CHARS} characters: ', nullif(concat_ws(', ', {length_checks}), ''))"


def string_column_names(rows: DataFrame) -> list[str]:
    return [field.name for field in rows.schema if field.dataType == TEXT]


def set_aside(rows: DataFrame, path: str, key: str | list[str]) -> None:
    """Append rows to the quarantine table at ``path``, skipping those whose ``key`` is already present."""
    quarantine = Table(rows.sparkSession, path, rows.schema)
    if quarantine.exists():
        rows = rows.join(quarantine.read(), key, "left_anti")
    quarantine.append(rows)


class AuditTable(NamedTuple):
    """An audit table holding the key, ``shown`` columns and note of rows whose ``note`` string column is not null.

    The note is staged in the same write as the load, using the main table's ``instead_of`` column to hold it.
    """

    note: str
    shown: Sequence[str]
    instead_of: str


class ExactlyOnceLoader:
    """Loads each source row exactly once into either a target table or its quarantine table.

    Both tables store the source ``key``, so there is no separate load state to get out of sync after an interruption.
    If the target has an ``id`` column, new rows get ids above the existing ones, in key order.

    ``path`` may also be a plain Parquet directory containing the columns that precede the key in the schema. It is
    appended to in place, and its pre-existing rows have a null key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        stage: str = "loading",
    ):
        self.key, self.stage = key, stage
        self.table = Table(spark, path, schema)
        if self.table.folder.entry_count() and not self.table.exists():
            self.table.folder = PlainParquetFolder(spark, path)
            existing_types = {
                field.name: field.dataType
                for field in spark.read.parquet(str(path)).schema
            }
            if mismatched_columns := [
                f.name
                for f in schema[: schema.names.index(key)]
                if existing_types.get(f.name) != f.dataType
            ]:
                raise ValueError(
                    f"{path} lacks the columns {', '.join(mismatched_columns)}, or has them with another type"
                )
        schema_without_id = StructType(
            [field for field in schema if field.name != "id"]
        )
        quarantine_schema = record(schema_without_id, reason=TEXT, stage=TEXT)
        self.quarantine = Table(
            spark, f"{self.table.folder.path}_quarantine", quarantine_schema
        )

    def pending(self, source_df: DataFrame, key: str | None = None) -> DataFrame:
        """Return source rows not yet loaded or quarantined. Pass ``key`` if the source key column has another name."""
        if not (self.table.exists() or self.quarantine.exists()):
            return source_df
        return anti_join_on_key(
            source_df,
            self.loaded().select(self.key).toDF(key or self.key),
            key or self.key,
        )

    def loaded(self) -> DataFrame:
        """Return the union of loaded and quarantined rows. The latter include the rejection ``reason`` and ``stage``."""
        return self.table.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def load(
        self,
        rows: DataFrame,
        keys_df: DataFrame | None = None,
        stored_as: Mapping[str, str] | None = None,
        reports: Mapping[str, AuditTable] | None = None,
    ) -> int:
        """Load new rows, quarantine those over the length limit unchanged, and return the combined row count.

        Rows are computed and written once, partitioned by destination. If they are expensive to compute, pass
        ``keys_df``, a single-column DataFrame that includes all their keys. Columns not in the table are ignored, and
        ``stored_as`` maps columns to the expressions for their stored values. Each audit table in ``reports`` is named
        after the target table plus its suffix. The target is committed last, so an interrupted run can be retried.
        """
        reports, path = reports or {}, self.table.folder.path
        reason_expr = length_violation_reason(
            name
            for name in string_column_names(rows)
            if name in self.table.schema.names
        )
        with_ids_df = self._with_ids(
            rows, rows.select(self.key) if keys_df is None else keys_df
        )
        routed_df = self._routed(with_ids_df, reason_expr, stored_as or {}, reports)
        observation = Observation()
        count_exprs = {
            dest: f"count_if(_to = '{dest}')"
            for dest in ("table", "quarantine", *reports)
        }
        with self.table.folder.new_load(part="_to=table") as staging_path:
            routed_df.observe(observation, *named(**count_exprs)).write.parquet(
                staging_path, partitionBy="_to"
            )
            row_counts = observation.get
            reader = rows.sparkSession.read.schema(self.table.schema)
            for suffix, (note_column, audit_columns, staging_column) in reports.items():
                if row_counts[suffix]:
                    audit_df = reader.parquet(
                        f"{staging_path}/_to={suffix}"
                    ).withColumnRenamed(staging_column, note_column)
                    set_aside(
                        audit_df.select(self.key, *audit_columns, note_column),
                        f"{path}_{suffix}",
                        self.key,
                    )
            if row_counts["quarantine"]:
                rejected_df = reader.parquet(f"{staging_path}/_to=quarantine").drop(
                    "id"
                )
                rejected_df = rejected_df.withColumns(
                    to_columns(reason=reason_expr, stage=literal(self.stage))
                )
                set_aside(rejected_df, self.quarantine.folder.path, self.key)
            if not row_counts["table"]:
                raise NothingToPublish
        self.table.create_if_missing()
        return row_counts["table"] + row_counts["quarantine"]

    def _routed(
        self,
        rows: DataFrame,
        reason_expr: str,
        stored_as: Mapping[str, str],
        reports: Mapping[str, AuditTable],
    ) -> DataFrame:
        """Emit each row once per destination ``_to``, in the table's schema and with that destination's overrides."""
        audit_routes = "".join(
            f", nvl2({report.note}, '{suffix}', NULL)"
            for suffix, report in reports.items()
        )
        exploded_df = rows.selectExpr(
            "*",
            f"explode(array(nvl2({reason_expr}, 'quarantine', 'table'){audit_routes})) AS _to",
        )
        overrides = {"table": stored_as} | {
            suffix: {report.instead_of: report.note}
            for suffix, report in reports.items()
        }
        column_exprs = {
            name: case_when(
                "_to",
                {
                    dest: exprs[name]
                    for dest, exprs in overrides.items()
                    if name in exprs
                },
                name,
            )
            for name in rows.columns
            if name in self.table.schema.names
        }
        routed_df = exploded_df.where("_to IS NOT NULL").select(
            "_to", *named(**column_exprs)
        )
        return conform_to_schema(routed_df, record(self.table.schema, _to=TEXT))

    def _with_ids(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        if "id" not in self.table.schema.names:
            return rows
        min_key, max_key = (
            keys_df.toDF("key")
            .selectExpr("coalesce(min(key), 0)", "coalesce(max(key), 0)")
            .first()
        )
        if max_key - min_key > _MAX_KEY_SPAN:
            return self.table.with_new_ids(materialize(rows).sort(self.key))
        return rows.withColumn(
            "id", F.expr(f"{self.key} - ({min_key}L) + {self.table.next_id()}L")
        )


def append_atomically(table: Table, rows: DataFrame, tag: str = "") -> None:
    """Append all rows by column name. An unknown column or oversized value raises and leaves the table unchanged."""
    rows = conform_to_schema(rows, table.schema)
    observation = Observation()
    with table.folder.new_load(tag) as path:
        rows.observe(
            observation,
            *named(reason=f"max({length_violation_reason(string_column_names(rows))})"),
        ).write.parquet(path)
        if reason := observation.get["reason"]:
            raise ValueError(f"nothing was loaded because of a value {reason}")
