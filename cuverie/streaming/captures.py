"""Streaming ingestion and monitoring of product captures.

No watermark is set by default: duplicate or late captures can arrive at any time and must still count exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuverie.functions.dates import utc_hour
from cuverie.functions.sql import named
from cuverie.plans.collection import load_captures, open_raw_table
from cuverie.plans.imports import parse_warc_responses
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS, INSTANT, LONG, TABLE_SCHEMAS, TEXT, record
from cuverie.sinks.loading import set_aside
from cuverie.sinks.tables import KeyedTable, Table
from cuverie.sources.captures import IS_USABLE_CAPTURE, deduplicate_captures
from cuverie.streaming.runner import replay, start, start_stateful_query
from cuverie.workspace import resolve_output_dir

_OUTCOMES = ("usable", "throttled", "unanswered", "other_failures")
_OUTCOME_EXPR = f"""CASE
    WHEN {IS_USABLE_CAPTURE} THEN 'usable'
    WHEN http_status IN (403, 429) THEN 'throttled'
    WHEN http_status IS NULL THEN 'unanswered'
    ELSE 'other_failures' END"""


def raw_bottles_table(spark: SparkSession, path: str) -> Table:
    return open_raw_table(spark, path).table


def load_raw_bottles(
    captures: DataFrame, raw_path: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming capture to the raw table once. Failed fetches are written to ``<raw_path>_failed``."""
    return start(
        captures, lambda batch_df, _: _load(batch_df, raw_path), raw_path, every
    )


def load_archived_bottles(
    records: DataFrame, raw_path: str, every: str | None = None
) -> StreamingQuery:
    """Append the responses in incoming crawl archives to the raw table, deduplicating across archives.

    ``records`` come from ``read_warc_stream`` with ``as_text`` and are converted to captures as in ``import_archives``.
    Failed fetches go to ``<raw_path>_failed``, and corrupt records to ``<raw_path>_broken`` with their file and offset.
    """

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        valid_df = parse_warc_responses(batch_df, f"{raw_path}_broken").where(
            "reason IS NULL"
        )
        _load(valid_df.select(TABLE_SCHEMAS["product_pages"].names), raw_path)

    return start(records, write_batch, raw_path, every)


def _load(captures: DataFrame, raw_path: str) -> None:
    set_aside(
        deduplicate_captures(captures.where(f"NOT ({IS_USABLE_CAPTURE})").drop("html")),
        f"{raw_path}_failed",
        "capture_id",
    )
    load_captures(open_raw_table(captures.sparkSession, raw_path), captures)


def health_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = record(
        website=TEXT,
        hour_start=INSTANT,
        **dict.fromkeys(["attempts", *_OUTCOMES], LONG),
    )
    return KeyedTable(spark, path, schema, ["website", "hour_start"])


def watch_fetches(
    captures: DataFrame,
    health_path: str,
    every: str | None = None,
    horizon: str | None = None,
) -> StreamingQuery:
    """Maintain fetch outcome counts per shop and hour, upserting only the hours that changed.

    If lateness is bounded, set ``horizon`` to a watermark delay such as ``"7 days"`` to limit the state size: older
    hours are evicted, and late captures for them are dropped.
    """
    fetches_df = captures.select(
        "capture_id",
        "website",
        *named(hour_start=utc_hour("fetched_at"), outcome=_OUTCOME_EXPR),
    )
    if horizon:
        fetches_df = fetches_df.withWatermark("hour_start", horizon)
    counts = named(
        attempts="count(*)",
        **{name: f"count_if(outcome = '{name}')" for name in _OUTCOMES},
    )
    hourly_df = (
        fetches_df.dropDuplicates(["capture_id", "hour_start"])
        .groupBy("website", "hour_start")
        .agg(*counts)
    )
    table = health_table(captures.sparkSession, health_path)
    return start_stateful_query(hourly_df, table, table.upsert, every)


@job
def stream_pages_to_raw(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the product captures as a stream into a new raw table, and return it."""
    path = f"{resolve_output_dir(spark)}/crawled_bottles"
    replay(
        spark,
        data_dir,
        ["product_pages"],
        lambda captures: load_raw_bottles(captures, path),
        batches,
    )
    return (
        raw_bottles_table(spark, path)
        .read()
        .selectExpr("capture_id", "fetched_at", *BOTTLE_FIELDS)
    )


@job
def stream_fetch_health(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the product captures as a stream, and return fetch outcome counts per shop and hour.

    A fetch counts as throttled if its HTTP status is 403 or 429, and as unanswered if it has no status.
    """
    path = f"{resolve_output_dir(spark)}/fetch_health"
    replay(
        spark,
        data_dir,
        ["product_pages"],
        lambda captures: watch_fetches(captures, path),
        batches,
    )
    return health_table(spark, path).read()
