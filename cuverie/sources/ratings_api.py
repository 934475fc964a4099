"""Parse the ratings API's search and detail responses into DataFrames."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from cuverie.functions import json_text
from cuverie.functions.sql import evaluate_once, to_columns, literal, named
from cuverie.operators.groups import latest_per_group, explode_with_position
from cuverie.workspace import materialize_with_metrics

# Sort keys that order a vintage's matches and detail documents chronologically.
MATCH_ORDER = ("fetched_at", "response_id", "position")
FETCH_ORDER = ("fetched_at", "fetch_id")

IS_WELL_FORMED = f"http_status <=> 200 AND {json_text.is_object('body')}"

_MATCH_LIST_PATTERN = r'"matches"\s*:\s*\['
_MATCH_SELECT_EXPRS = ("try_cast(found.vintage.id AS bigint) AS vintage_id", "found.*")
_NAME_ARRAY_TYPE = "array<struct<name: string>>"


def _match_schema(float_type: str, int_type: str) -> str:
    return f"""struct<
        price: struct<amount: {float_type}, url: string, discounted_from: {float_type}>,
        vintage: struct<
            id: {int_type},
            name: string,
            year: string,
            image: struct<location: string, variations: map<string, string>>,
            statistics: struct<ratings_average: {float_type}, ratings_count: {int_type}>,
            top_list_rankings: array<struct<rank: {int_type}, top_list: struct<name: string>>>,
            wine: struct<
                name: string,
                type_id: {int_type},
                winery: struct<name: string>,
                region: struct<name: string, country: struct<name: string>>,
                style: struct<name: string, grapes: {_NAME_ARRAY_TYPE}, food: {_NAME_ARRAY_TYPE}>>>>"""


def _parse_match_array(document: str, element_type: str) -> str:
    return (
        json_text.parse_json_object(
            document, f"explore_vintage struct<matches: array<{element_type}>>"
        )
        + ".explore_vintage.matches"
    )


def _parse_matches(
    document: str, float_type: str = "double", int_type: str = "bigint"
) -> str:
    return _parse_match_array(document, _match_schema(float_type, int_type))


def _parse_detail(
    document: str, float_type: str = "double", int_type: str = "bigint"
) -> str:
    wine_schema = f"struct<grapes: {_NAME_ARRAY_TYPE}, alcohol: {float_type}, style: struct<acidity: {float_type}>>"
    return (
        json_text.parse_json_object(
            document, f"vintage struct<id: {int_type}, wine: {wine_schema}>"
        )
        + ".vintage"
    )


# ``body`` with sentinel zeros (meaning "unknown") replaced by null.
BODY_ZEROS_AS_NULLS = json_text.replace_zeros_with_null("body", except_key="id")

# The matches parsed from ``body``: with typed numbers, with sentinel zeros as null, and with numbers as raw strings.
MATCHES = _parse_matches("body")
MATCHES_ZEROS_AS_NULLS = _parse_matches(BODY_ZEROS_AS_NULLS)
MATCHES_NUMBERS_AS_STRINGS = _parse_matches(
    json_text.quote_numbers("body"), "string", "string"
)

# Number of matches in ``body``, regardless of their schema; null if the array is missing.
MATCH_COUNT = f"array_size({_parse_match_array('body', 'string')})"

# The vintage parsed from a detail ``body``: with typed numbers, and with numbers as raw strings.
DETAIL = _parse_detail("body")
DETAIL_NUMBERS_AS_STRINGS = _parse_detail(
    json_text.quote_numbers("body"), "string", "string"
)


def parse_match_fields(*paths: str, document: str = "body") -> str:
    """Build a SQL expression that parses the matches in ``document``, pruned to ``vintage.id`` and the dotted paths."""
    full_schema = StructType.fromDDL(_match_schema("double", "bigint"))
    return _parse_match_array(
        document,
        json_text.prune_schema(full_schema, ["vintage.id", *paths]).simpleString(),
    )


def matches(responses_df: DataFrame, matches_expr: str = MATCHES) -> DataFrame:
    """Explode well-formed search responses into one row per match, with ``vintage_id``, ``vintage`` and ``price``."""
    response_columns = ("response_id", "page_no", "url", "fetched_at")
    exploded_df = explode_with_position(
        responses_df.where("http_status = 200"),
        f"CASE WHEN {IS_WELL_FORMED} THEN {matches_expr} END",
        "found",
        *response_columns,
    )
    return exploded_df.selectExpr(*response_columns, "position", *_MATCH_SELECT_EXPRS)


def get_latest_matches(responses_df: DataFrame, **fields: str) -> DataFrame:
    """Return the ``fields`` expressions evaluated on the latest match for each ``vintage_id``."""
    matches_df = (
        matches(responses_df)
        .where("vintage_id IS NOT NULL")
        .select("vintage_id", *MATCH_ORDER, *named(**fields))
    )
    return latest_per_group(matches_df, ["vintage_id"], MATCH_ORDER).drop(*MATCH_ORDER)


def details(fetches_df: DataFrame, detail_expr: str = DETAIL) -> DataFrame:
    """Return one row per well-formed detail document that has a vintage id, with ``vintage_id`` and ``wine``."""
    vintage_expr = evaluate_once(
        f"CASE WHEN {IS_WELL_FORMED} THEN {detail_expr} END", "vintage"
    )
    parsed_df = fetches_df.where("http_status = 200").selectExpr(
        *FETCH_ORDER, vintage_expr
    )
    details_df = parsed_df.selectExpr(
        *FETCH_ORDER, "try_cast(vintage.id AS bigint) AS vintage_id", "vintage.wine"
    )
    return details_df.where("vintage_id IS NOT NULL")


def get_latest_details(
    fetches_df: DataFrame, detail_expr: str = DETAIL, **fields: str
) -> DataFrame:
    """Return the ``fields`` expressions evaluated on the latest detail document for each ``vintage_id``."""
    details_df = details(fetches_df, detail_expr).select(
        "vintage_id", *FETCH_ORDER, *named(**fields)
    )
    return latest_per_group(details_df, ["vintage_id"], FETCH_ORDER).drop(*FETCH_ORDER)


def _malformed_reason(is_complete_expr: str) -> str:
    return f"""CASE
        WHEN NOT {is_complete_expr} THEN 'incomplete JSON'
        WHEN body NOT RLIKE {literal(_MATCH_LIST_PATTERN)} THEN 'no list of matches' END"""


def find_malformed_responses(responses_df: DataFrame) -> DataFrame:
    """Return the HTTP 200 search responses with incomplete JSON or no matches array, each with a ``reason``."""
    reason_expr = evaluate_once(
        _malformed_reason(json_text.is_object("body")), "reason"
    )
    return (
        responses_df.where("http_status = 200")
        .selectExpr("*", reason_expr)
        .where("reason IS NOT NULL")
    )


class ParsedResponses(NamedTuple):
    """Result of parsing search responses: the matches, their count (``size``) and the malformed responses."""

    matches: DataFrame
    size: int
    malformed: DataFrame


def parse_and_materialize_responses(
    responses_df: DataFrame, matches_expr: str, columns: Sequence[Column | str]
) -> ParsedResponses:
    """Materialize the selected ``columns`` of the matches, and the malformed responses, in one pass over the bodies."""
    successful_df = responses_df.where("http_status = 200")
    checked_df = successful_df.selectExpr(
        "*", evaluate_once(json_text.is_object("body"), "whole")
    )
    exploded_df = checked_df.selectExpr(
        "*",
        f"posexplode_outer(CASE WHEN whole THEN {matches_expr} END) AS (place, found)",
    )
    exploded_df = exploded_df.withColumns(
        to_columns(
            position="place + 1",
            reason=f"if(place IS NULL, {_malformed_reason('whole')}, NULL)",
        )
    )
    exploded_df = exploded_df.selectExpr("*", *_MATCH_SELECT_EXPRS).where(
        "place IS NOT NULL OR reason IS NOT NULL"
    )
    rejected_expr = (
        f"nvl2(reason, struct({', '.join(responses_df.columns)}, reason), NULL)"
    )
    materialized_df, metrics = materialize_with_metrics(
        exploded_df.select(*columns, *named(refused=rejected_expr)),
        size="count_if(refused IS NULL)",
    )
    malformed_df = materialized_df.where("refused IS NOT NULL").select("refused.*")
    return ParsedResponses(
        materialized_df.where("refused IS NULL").drop("refused"),
        metrics["size"],
        malformed_df,
    )
