"""Streaming jobs over the rating service's documents.

No watermark is set: a document may arrive arbitrarily late and must still be fully processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import semi_join
from cuverie.operators.nearest import forward_asof_join
from cuverie.plans.vintages import DETAIL_GRAPES, EXPORT_COLUMNS
from cuverie.registry import job
from cuverie.schemas import DOUBLE, INSTANT, INT, LONG, TEXT, record
from cuverie.sinks.tables import KeyedTable, Table, conform_to_schema
from cuverie.sources import ratings_api as api
from cuverie.streaming.runner import (
    make_idempotent_writer,
    replay,
    start,
    start_stateful_query,
    read_bootstrap_stream,
)
from cuverie.streaming.state import first_per_key, top_k_values, aggregate_per_key
from cuverie.workspace import materialize_with_metrics, resolve_output_dir

# As-of join tolerance: a detail document joins to a match if it is fetched at most this many microseconds later.
DETAIL_WAIT_MICROS = 10 * 60 * 1_000_000

_MATCH_SCHEMA = record(response_id=LONG, position=INT)
_DETAIL_SCHEMA = record(detail_id=LONG, alcohol=DOUBLE, grapes=TEXT)
_PRICES_SCHEMA = record(
    vintage_id=LONG,
    price=DOUBLE,
    seen_at=INSTANT,
    previous_price=DOUBLE,
    lowest_price=DOUBLE,
    sightings=LONG,
)
_SIGHTING_SCHEMA = record(record(moment=LONG), _MATCH_SCHEMA)
_LAST_SIGHTINGS_SCHEMA = record(
    last_sighting=_SIGHTING_SCHEMA, previous_sighting=_SIGHTING_SCHEMA
)
_SUMMARY_SCHEMA = record(
    vintage_id=LONG,
    sightings=LONG,
    inherited=LONG,
    lowest_price=DOUBLE,
    seen=record(_SIGHTING_SCHEMA, price=DOUBLE),
)


def new_vintages_table(spark: SparkSession, path: str) -> Table:
    schema = record(
        record(vintage_id=LONG),
        _MATCH_SCHEMA,
        name=TEXT,
        winery=TEXT,
        rating=DOUBLE,
        price=DOUBLE,
    )
    return Table(spark, path, schema)


def pass_on_new_vintages(
    responses: DataFrame, path: str, every: str | None = None, known: str | None = None
) -> StreamingQuery:
    """Deduplicate matches by vintage and append the first of each. Malformed responses go to ``<path>_malformed``.

    Previously seen ids are held in streaming state, so the output table is never read.

    ``known`` is a bootstrap table (see ``read_bootstrap_stream``) whose ``vintage_id`` values are never emitted.
    """
    table = new_vintages_table(responses.sparkSession, path)
    known_ids_df = (
        read_bootstrap_stream(table, known, ["vintage_id"]) if known else None
    )
    attribute_cols = named(
        **{name: EXPORT_COLUMNS[name] for name in ("name", "winery", "rating", "price")}
    )
    field_paths = (
        "vintage.wine.name",
        "vintage.wine.winery.name",
        "vintage.statistics.ratings_average",
        "price.amount",
    )
    matches_df = api.matches(
        responses,
        api.parse_match_fields(*field_paths, document=api.BODY_ZEROS_AS_NULLS),
    ).where("vintage_id IS NOT NULL")
    first_matches_df = first_per_key(
        matches_df.select("vintage_id", *_MATCH_SCHEMA.names, *attribute_cols),
        "vintage_id",
        _MATCH_SCHEMA.names,
        known_ids_df,
    )
    malformed_df = api.find_malformed_responses(responses).selectExpr(
        "struct(response_id, * EXCEPT (response_id)) AS refused"
    )
    changes_df = first_matches_df.unionByName(malformed_df, allowMissingColumns=True)
    return start_stateful_query(
        changes_df, table, table.append, every, f"{path}_malformed"
    )


def prices_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _PRICES_SCHEMA, ["vintage_id"])


def track_prices(
    responses: DataFrame, path: str, every: str | None = None, known: str | None = None
) -> StreamingQuery:
    """Maintain each vintage's current, previous and lowest price, ordered by fetch time rather than arrival time.

    Streaming state holds each vintage's running aggregates and two latest observations, which is enough to handle
    late data. It also holds a compact deduplication key for every observation, to detect redeliveries. Each
    micro-batch upserts the vintages it contains without reading the table.

    ``known`` is a price table to bootstrap from (see ``read_bootstrap_stream``). Files written by this stream include
    the event times of the two latest observations, so a stream bootstrapped from them orders late data exactly. For
    other tables, the previous price is assumed to have been observed just before the current one. A response already
    counted in ``known`` changes no price, but increments ``sightings`` again.
    """

    table = KeyedTable(
        responses.sparkSession,
        path,
        record(_PRICES_SCHEMA, _LAST_SIGHTINGS_SCHEMA),
        ["vintage_id"],
    )
    priced_df = api.matches(responses, api.parse_match_fields("price.amount")).where(
        "price.amount > 0"
    )
    stats_df = _to_summary_rows(priced_df, sightings="1", lowest_price="price.amount")
    observations_df = _to_summary_rows(
        priced_df,
        seen="struct(unix_micros(fetched_at), response_id, position, price.amount)",
    )
    if known:
        bootstrap_stats_df, bootstrap_observations_df = _bootstrap_price_summaries(
            read_bootstrap_stream(
                table, known, _PRICES_SCHEMA.names, *_LAST_SIGHTINGS_SCHEMA
            )
        )
        stats_df = stats_df.union(bootstrap_stats_df)
        observations_df = observations_df.union(bootstrap_observations_df)
    # Counts are cumulative across versions of a bootstrap row, so take the maximum rather than the sum.
    count_cols = named(
        sightings="coalesce(sum(sightings), 0) + coalesce(max(inherited), 0)"
    )
    aggregate_cols = [
        *count_cols,
        *named(lowest_price="min(lowest_price)"),
        top_k_values("seen", 2).alias("newest"),
    ]
    # A redelivered observation is counted, but is deduplicated so that it cannot be both the latest and the previous.
    aggregated_df = aggregate_per_key(
        stats_df.union(observations_df.dropDuplicates(["vintage_id", "seen"])),
        aggregate_cols,
    )
    ranked_df = aggregated_df.withColumns(
        to_columns(
            last="get(newest, 0)", previous="coalesce(get(newest, 1), get(newest, 0))"
        )
    )
    output_cols = to_columns(
        price="last.price",
        seen_at="timestamp_micros(last.moment)",
        previous_price="if(sightings > 1, previous.price, NULL)",
        last_sighting="struct(last.moment, last.response_id, last.position)",
        previous_sighting="struct(previous.moment, previous.response_id, previous.position)",
    )
    return start_stateful_query(
        ranked_df.withColumns(output_cols), table, table.upsert, every
    )


def _to_summary_rows(df: DataFrame, **exprs: str) -> DataFrame:
    return conform_to_schema(
        df.where("vintage_id IS NOT NULL").select("vintage_id", *named(**exprs)),
        _SUMMARY_SCHEMA,
    )


def _bootstrap_price_summaries(prices_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert stored prices to partial aggregates and price observations.

    An observation with no stored ordering key sorts before any real observation with the same event time.
    """

    def build_observation_expr(
        col_name: str, default_position: str, price_expr: str
    ) -> str:
        defaults = "unix_micros(seen_at)", f"sightings - {2**62}", default_position
        order_key = ", ".join(
            f"coalesce({col_name}.{field}, {default})"
            for field, default in zip(_SIGHTING_SCHEMA.names, defaults)
        )
        return f"cast(struct({order_key}, {price_expr}) AS {_SUMMARY_SCHEMA['seen'].dataType.simpleString()})"

    latest_expr = build_observation_expr("last_sighting", "1", "price")
    previous_expr = build_observation_expr(
        "previous_sighting",
        "nvl2(previous_price, 0, 1)",
        "coalesce(previous_price, price)",
    )
    valid_df = prices_df.where("price > 0 AND sightings > 0 AND seen_at IS NOT NULL")
    stats_df = _to_summary_rows(
        valid_df,
        inherited="sightings",
        lowest_price="least(lowest_price, previous_price, price)",
    )
    return stats_df, _to_summary_rows(
        valid_df, seen=f"explode(array({latest_expr}, {previous_expr}))"
    )


def pairs_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        record(_MATCH_SCHEMA, record(vintage_id=LONG), _DETAIL_SCHEMA),
        _MATCH_SCHEMA.names,
    )


def pair_with_details(
    responses: DataFrame, fetches: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Join each match to the first detail document that follows it in event time, regardless of arrival order.

    A stream-stream join would require a watermark, drop late data, and withhold the most recent unjoined matches.
    Instead, both sides are appended to ``<path>_log``. A match is written immediately and upserted again if a closer
    detail document arrives.
    """
    spark = responses.sparkSession
    table = pairs_table(spark, path)
    event_log = Table(
        spark,
        f"{path}_log",
        record(_MATCH_SCHEMA, vintage_id=LONG, moment=LONG, detail=_DETAIL_SCHEMA),
    )
    event_exprs = ("vintage_id", "unix_micros(fetched_at) AS moment")
    matches_df = (
        api.matches(responses)
        .where("vintage_id IS NOT NULL")
        .selectExpr(*event_exprs, *_MATCH_SCHEMA.names)
    )
    detail_expr = f"struct(fetch_id AS detail_id, wine.alcohol AS alcohol, {DETAIL_GRAPES} AS grapes) AS detail"
    events_df = matches_df.unionByName(
        api.details(fetches).selectExpr(*event_exprs, detail_expr),
        allowMissingColumns=True,
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        new_events_df, time_range = materialize_with_metrics(
            batch_df, first="min(moment)", last="max(moment)"
        )
        if time_range["first"] is None:
            return
        if not event_log.has_load(tag):
            event_log.append(new_events_df, tag)
        in_range_df = event_log.read().where(
            f"moment BETWEEN {time_range['first'] - DETAIL_WAIT_MICROS} AND {time_range['last'] + DETAIL_WAIT_MICROS}"
        )
        candidates_df = semi_join(in_range_df, new_events_df, ["vintage_id"])
        affected_df = candidates_df.where(
            f"detail IS NULL AND moment <= {time_range['last']}"
        ).drop("detail")
        joined_df = forward_asof_join(
            affected_df,
            candidates_df.where("detail IS NOT NULL"),
            "vintage_id",
            "detail",
            DETAIL_WAIT_MICROS,
        )
        table.upsert(
            joined_df.select(*_MATCH_SCHEMA.names, "vintage_id", "detail.*"), tag
        )

    return start(events_df, make_idempotent_writer(table, write_batch), path, every)


@job
def stream_new_vintages(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the search responses as a stream, and return the first record for each vintage."""
    path = f"{resolve_output_dir(spark)}/new_vintages"
    replay(
        spark,
        data_dir,
        ["explore_responses"],
        lambda responses: pass_on_new_vintages(responses, path),
        batches,
    )
    return new_vintages_table(spark, path).read()


@job
def stream_vintage_prices(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the search responses as a stream, and return each vintage's current, previous and lowest price."""
    path = f"{resolve_output_dir(spark)}/vintage_prices"
    replay(
        spark,
        data_dir,
        ["explore_responses"],
        lambda responses: track_prices(responses, path),
        batches,
    )
    return prices_table(spark, path).read()


@job
def stream_match_details(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay search responses and detail documents as two streams, and return each match with its detail, if any.

    A match's detail is the first document for its vintage that was fetched within the following ten minutes.
    """
    path = f"{resolve_output_dir(spark)}/match_details"
    table_names = ["explore_responses", "vintage_details"]
    replay(
        spark,
        data_dir,
        table_names,
        lambda *streams: pair_with_details(*streams, path),
        batches,
    )
    return pairs_table(spark, path).read()
