"""Filtering and deduplication of captured web pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cuverie.functions.sql import literal_list

IS_USABLE_CAPTURE = "http_status <=> 200 AND html IS NOT NULL"


def usable(captures_df: DataFrame, shops: Iterable[str]) -> DataFrame:
    """Return captures from the given shops that have HTTP status 200 and non-null HTML."""
    return captures_df.where(
        f"website IN ({literal_list(shops)}) AND {IS_USABLE_CAPTURE}"
    )


def deduplicate_captures(parsed_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a capture. Call this after parsing the pages to avoid shuffling HTML."""
    return parsed_df.distinct()
