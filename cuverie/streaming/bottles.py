"""Streaming cleaning and deduplication of raw bottle records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuverie.functions.sql import evaluate_once, to_columns
from cuverie.operators.groups import latest_per_group
from cuverie.operators.matching import Matcher
from cuverie.plans.cleaning import CLEANED_COLUMNS, SHOPS, clean_bottles
from cuverie.plans.offers import OFFER_KEY
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.registry import job
from cuverie.schemas import BOTTLE_SCHEMA, BOTTLE_FIELDS, LONG, record
from cuverie.sinks.loading import length_violation_reason
from cuverie.sinks.tables import KeyedTable, conform_to_schema
from cuverie.sources.tables import load
from cuverie.streaming.runner import replay, start_stateful_query, read_bootstrap_stream
from cuverie.workspace import resolve_output_dir


def newest_bottles_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, record(record(raw_id=LONG), BOTTLE_SCHEMA), OFFER_KEY
    )


def keep_newest_cleaned(
    raw: DataFrame,
    matcher: Matcher,
    path: str,
    every: str | None = None,
    known: str | None = None,
) -> StreamingQuery:
    """Clean incoming raw rows and keep the one with the highest id per shop URL, regardless of arrival order.

    The latest rows are held in streaming state, so each micro-batch upserts its URLs without reading the table. Rows
    with no URL or a value over its length limit are written to ``<path>_quarantine``.

    ``known`` is the path of another table of cleaned bottles with ``raw_id``, used to bootstrap the state through
    ``read_bootstrap_stream``. Its rows are not cleaned again and are ranked by that id like any others. Those without
    an id or URL are ignored.
    """
    table = newest_bottles_table(raw.sparkSession, path)
    reason_expr = f"CASE WHEN url IS NULL THEN 'no url' ELSE {length_violation_reason(BOTTLE_FIELDS)} END"
    cleaned_df = clean_bottles(raw, SHOPS, matcher).selectExpr(
        *CLEANED_COLUMNS, evaluate_once(reason_expr, "reason")
    )
    if known:
        bootstrap_df = conform_to_schema(
            read_bootstrap_stream(table, known, table.schema.names), table.schema
        )
        cleaned_df = cleaned_df.unionByName(
            bootstrap_df.dropna(subset=["raw_id", *OFFER_KEY]), allowMissingColumns=True
        )
    # Give each rejected row its own group so that a single cleaning pass feeds both outputs.
    latest_df = latest_per_group(
        cleaned_df.withColumns(to_columns(apart="nvl2(reason, raw_id, NULL)")),
        [*OFFER_KEY, "apart"],
        ["raw_id"],
    )
    changes_df = latest_df.withColumns(
        to_columns(
            refused=f"nvl2(reason, struct({', '.join(cleaned_df.columns)}), NULL)"
        )
    )
    return start_stateful_query(
        changes_df, table, table.upsert, every, f"{path}_quarantine"
    )


@job
def stream_clean_bottles(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the raw table as a stream, and return the latest cleaned record for each shop URL."""
    path = f"{resolve_output_dir(spark)}/newest_bottles"
    matcher = build_grape_matcher(load(spark, data_dir, "business_grape"))
    replay(
        spark,
        data_dir,
        ["crawled_bottles"],
        lambda raw: keep_newest_cleaned(raw, matcher, path),
        batches,
    )
    return newest_bottles_table(spark, path).read()
