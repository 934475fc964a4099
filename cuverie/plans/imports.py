"""Ingest crawler output and database dumps into the tables that the other jobs read.

Each import parses its files once and quarantines invalid records next to the target table. Imports are idempotent:
they can be interrupted and rerun, even after new files arrive, without loading anything twice.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cuverie.folders import Folder
from cuverie.functions import json_text
from cuverie.functions.sql import evaluate_once, to_columns, named
from cuverie.plans.vintages import EXPORT_COLUMNS
from cuverie.schemas import (
    BOTTLE_FIELDS,
    RAW_BOTTLES_SCHEMA,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    record,
    texts,
)
from cuverie.sinks.loading import length_violation_reason, set_aside
from cuverie.sinks.tables import OWN_IDS_TAG, Table, anti_join_on_key
from cuverie.sources import ratings_api as api
from cuverie.sources.csv_files import read_csv_dump, format_dump_record
from cuverie.sources.json_files import (
    list_app_partitions,
    read_json_documents,
    read_review_partitions,
)
from cuverie.sources.tables import read_table
from cuverie.sources.warc import read_warc
from cuverie.workspace import materialize, materialize_with_metrics

CAPTURES_SCHEMA = record(TABLE_SCHEMAS["product_pages"], charset=TEXT, body_bytes=LONG)

_ARCHIVE_SCHEMA = record(file_name=TEXT, file_bytes=LONG)
_TARGET_URI = "regexp_replace(headers['warc-target-uri'], '^<(.*)>$', '$1')"

# Map a WARC response record to capture columns. Capture-ID and Website are our custom headers and may be missing.
_WARC_COLUMN_EXPRS = {
    "capture_id": """coalesce(
        try_cast(headers['capture-id'] AS bigint),
        nvl2(headers['warc-record-id'], shiftrightunsigned(xxhash64(headers['warc-record-id']), 1), NULL))""",
    "website": rf"""coalesce(headers['website'], regexp_extract({_TARGET_URI}, r'^(?:\w+://)?(?:www\.)?([^/.:]*)'))""",
    "url": _TARGET_URI,
    "fetched_at": "try_cast(headers['warc-date'] AS timestamp)",
    "http_status": "http_status",
    "html": "if(payload_bytes > 0, text, NULL)",
    "charset": "charset",
    "body_bytes": "payload_bytes",
}


def import_archives(spark: SparkSession, folder: str, captures_path: str) -> DataFrame:
    """Append complete response records from the WARC files under ``folder`` to a capture table and return the table.

    ``html`` is the body decoded with the charset from the HTTP header, ignoring any declared in the markup, or null if
    the body is empty. Error pages are included. Records that are truncated or missing an id, URL or date are written to
    ``<captures_path>_quarantine`` with their file name and offset. A file is reread only if its size has changed, and
    existing captures are skipped. A record present in two new files is stored twice; downstream jobs deduplicate it.
    """
    table = Table(spark, captures_path, CAPTURES_SCHEMA)
    imported_files = (
        table.attached("files", _ARCHIVE_SCHEMA).collect() if table.exists() else []
    )
    parsed = parse_warc_responses(
        read_warc(spark, folder, as_text=True, skip=imported_files),
        f"{table.folder.path}_quarantine",
    )
    captures = parsed.where("reason IS NULL").select(CAPTURES_SCHEMA.names)
    if table.exists():
        captures = anti_join_on_key(captures, table.read(), "capture_id")
    table.append(captures, files=parsed.select(_ARCHIVE_SCHEMA.names).distinct())
    return table.read()


def parse_warc_responses(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse WARC responses into the ``CAPTURES_SCHEMA`` columns plus file metadata, and materialize the result.

    ``records`` must have a ``text`` column. Corrupt and unidentified records are returned with a rejection ``reason``
    and are also written to ``quarantine_path``.
    """
    records = records.where("record_type = 'response' OR problem IS NOT NULL")
    reason = "coalesce(problem, if(capture_id IS NULL OR url IS NULL OR fetched_at IS NULL, 'unidentified', NULL))"
    parsed = records.select(
        *_ARCHIVE_SCHEMA.names, "offset", "problem", *named(**_WARC_COLUMN_EXPRS)
    )
    parsed, metrics = materialize_with_metrics(
        parsed.withColumns(to_columns(reason=reason)), refused="count(reason)"
    )
    if metrics["refused"]:
        rejected = parsed.where("reason IS NOT NULL").select(
            "file_name", "offset", "capture_id", "url", "reason"
        )
        set_aside(rejected, quarantine_path, ["file_name", "offset"])
    return parsed


def import_responses(spark: SparkSession, folder: str, matches_path: str) -> DataFrame:
    """Append matches from the search responses under ``folder`` to a table and return the results for all files so far.

    A file with matches yields one row per match, numbered from 1, with ``outcome`` 'match' and the CSV export columns.
    Any other file yields one row at position 0: 'malformed' if it is not exactly one JSON document, 'no_list' if it has
    no match list, and 'empty' otherwise. The first two are written to ``<matches_path>_quarantine`` with their body,
    and empty pages are logged in ``<matches_path>_empty``. Previously processed files are not reread.
    """
    empty_input = spark.createDataFrame([], texts("file_name body"))
    table = Table(
        spark, matches_path, _read_response_rows(empty_input).drop("body").schema
    )
    quarantine = Table(
        spark, f"{table.folder.path}_quarantine", texts("file_name outcome body")
    )
    empty_pages = Table(spark, f"{table.folder.path}_empty", texts("file_name outcome"))

    def read_outcomes() -> DataFrame:
        without_matches = (
            quarantine.read()
            .drop("body")
            .union(empty_pages.read())
            .withColumns(to_columns(position="0"))
        )
        return table.read().unionByName(without_matches, allowMissingColumns=True)

    processed_files = (
        read_outcomes().where("position <= 1").select("file_name")
        if quarantine.exists()
        else None
    )
    documents, file_names = read_json_documents(spark, folder, skip=processed_files)
    parsed = materialize(_read_response_rows(documents))
    unread_files = file_names.join(
        parsed.where("position <= 1"), "file_name", "left_anti"
    ).selectExpr("*", "'malformed'", "''")
    quarantine.append(
        parsed.where("body IS NOT NULL")
        .select(quarantine.schema.names)
        .union(unread_files)
    )
    empty_pages.append(
        parsed.where("outcome = 'empty'").select(empty_pages.schema.names)
    )
    table.append(parsed.where("outcome = 'match'").drop("body"))
    return read_outcomes()


def _read_response_rows(files: DataFrame) -> DataFrame:
    """Parse response files into outcome rows, keeping ``body`` only for files that should be quarantined."""
    validated = files.selectExpr(
        "*", evaluate_once(json_text.is_valid_json("body"), "whole")
    )
    with_counts = validated.selectExpr(
        "*", evaluate_once(f"CASE WHEN whole THEN {api.MATCH_COUNT} END", "size")
    )
    outcome = "CASE WHEN NOT whole THEN 'malformed' WHEN size > 0 THEN 'match' ELSE nvl2(size, 'empty', 'no_list') END"
    # Generate positions from the match count so that elements the schema cannot parse still get a row.
    parsed = f"coalesce({api.MATCHES_ZEROS_AS_NULLS}, array())"
    indexed = f"CASE WHEN size > 0 THEN zip_with(sequence(1, size), {parsed}, (place, found) -> (place, found)) END"
    exploded = with_counts.selectExpr(
        "*", f"inline_outer({indexed}) AS (place, found)"
    ).selectExpr("*", "found.*")
    columns = named(
        position="coalesce(place, 0)",
        outcome=outcome,
        **EXPORT_COLUMNS,
        body="nvl2(size, NULL, body)",
    )
    return exploded.select("file_name", *columns)


def import_reviews(
    spark: SparkSession, root: str, reviews_path: str, apps: Sequence[str] | None = None
) -> DataFrame:
    """Load reviews for ``apps`` (all apps by default) from their directories under ``root`` and return the full table.

    The table is also partitioned by app. Imported partitions are overwritten one at a time, with previous versions kept
    in ``<reviews_path>_replaced``; other partitions are untouched. Reviews are not deduplicated or shuffled. Lines that
    are invalid JSON or lack an app id, rating or date go to ``<reviews_path>_quarantine`` with their file name.
    """
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"there is no folder {root}")
    partitions = list_app_partitions(spark, root, apps)
    table = Folder(spark, reviews_path)
    schema = TABLE_SCHEMAS["app_reviews"]
    if table.entry_count() > len(list_app_partitions(spark, reviews_path)):
        raise ValueError(
            f"{reviews_path} holds files that are not an app's folder; choose another location"
        )
    reason = """CASE WHEN bad_line IS NOT NULL THEN 'malformed'
        WHEN app_id IS NULL OR rating IS NULL OR posted_at IS NULL THEN 'incomplete' END"""
    reviews = read_review_partitions(spark, root, partitions).withColumns(
        to_columns(reason=reason)
    )
    reviews, metrics = materialize_with_metrics(reviews, refused="count(reason)")
    if metrics["refused"]:
        line_expr = (
            f"coalesce(bad_line, to_json(struct({', '.join(schema.names)}))) AS line"
        )
        rejected = reviews.where("reason IS NOT NULL").selectExpr(
            "file_name", "app_name", line_expr, "reason"
        )
        set_aside(rejected, f"{table.path}_quarantine", ["file_name", "line"])
    with table.new_parts(partitions) as staging_path:
        reviews.where("reason IS NULL").select(schema.names).write.parquet(
            staging_path, partitionBy="app_name"
        )
    return read_table(spark, table.path, schema).fillna({"app_name": ""})


class DumpReport(NamedTuple):
    """Record counts: total ``read``, newly ``stored``, previously loaded (``known``) and rejected (``set_aside``)."""

    read: int
    stored: int
    known: int
    set_aside: int


def import_dump(spark: SparkSession, dump_path: str, raw_path: str) -> DumpReport:
    """Append a CSV dump of a raw table to the raw table, preserving ids and creating the table if needed.

    The file is read in parallel and columns are mapped by position. A valid record has exactly 21 fields, an integer id
    and no value over the length limit; others go to ``<raw_path>_bad_records`` with their text and rejection reason.
    Existing ids are skipped.
    """
    table = Table(spark, raw_path, RAW_BOTTLES_SCHEMA)
    reason = f"""CASE WHEN bad_record IS NOT NULL THEN 'not {len(RAW_BOTTLES_SCHEMA)} fields'
        WHEN number IS NULL THEN 'no integer id' ELSE {length_violation_reason(BOTTLE_FIELDS)} END"""
    records = read_csv_dump(spark, dump_path, RAW_BOTTLES_SCHEMA.names).withColumns(
        to_columns(number="try_cast(id AS bigint)")
    )
    records, metrics = materialize_with_metrics(
        records.withColumns(to_columns(reason=reason)),
        read="count(*)",
        bad="count(reason)",
    )
    if metrics["bad"]:
        record_expr = f"coalesce(bad_record, {format_dump_record('id', *BOTTLE_FIELDS)}) AS record"
        rejected = records.where("reason IS NOT NULL").selectExpr(record_expr, "reason")
        set_aside(rejected, f"{table.folder.path}_bad_records", "record")
    valid_count = new_count = metrics["read"] - metrics["bad"]
    rows = records.where("reason IS NULL").selectExpr("number AS id", *BOTTLE_FIELDS)
    if table.exists():
        rows = anti_join_on_key(rows, table.read(), "id")
        new_count = rows.count()
    table.append(rows, OWN_IDS_TAG)
    return DumpReport(
        metrics["read"], new_count, valid_count - new_count, metrics["bad"]
    )
