"""Export the rating service's vintages to CSV, or load them into tables with their details and images."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions import urls
from cuverie.functions.arrays import join_non_null
from cuverie.functions.sql import between, to_columns, named
from cuverie.operators.groups import (
    earliest_per_group,
    latest_per_group,
    lookup_join_non_null,
    prefilter_by_keys,
)
from cuverie.registry import job
from cuverie.schemas import LEGACY_BOTTLES_SCHEMA, INT, LONG, RED_WINES_SCHEMA, record
from cuverie.sinks.exports import export, read_export
from cuverie.sinks.loading import ExactlyOnceLoader, set_aside
from cuverie.sinks.tables import Table, anti_join_on_key
from cuverie.sources import ratings_api as api
from cuverie.sources.tables import load, table_path
from cuverie.workspace import resolve_output_dir

_MATCH_KEY_TYPES = {"response_id": LONG, "position": INT}

# Export columns in output order, each mapped to its source expression on a match.
EXPORT_COLUMNS = {
    "website_id": "string(nullif(vintage.id, 0))",
    "winery": "nullif(vintage.wine.winery.name, '')",
    "name": "nullif(vintage.wine.name, '')",
    "vintage": "nullif(vintage.year, '')",
    "region": "nullif(vintage.wine.region.name, '')",
    "country": "nullif(vintage.wine.region.country.name, '')",
    "grapes": "vintage.wine.style.grapes.name",
    "rating": "vintage.statistics.ratings_average",
    "price": "price.amount",
    "discounted_from": "price.discounted_from",
    "image": "vintage.image.variations['bottle_medium']",
    "image_label": "nullif(vintage.image.location, '')",
    "top_list_rankings": "transform(vintage.top_list_rankings, ranking -> ranking.top_list.name)",
    "url": "nullif(price.url, '')",
}

IMAGE_URL = T.first_non_empty(
    "vintage.image.variations['bottle_medium']", "vintage.image.location"
)
DETAIL_GRAPES = join_non_null("wine.grapes.name", "|")


def fill_empty_placeholder(expr: str) -> str:
    """Replace null with the string ``empty``, the missing-value placeholder used in these tables."""
    return f"coalesce({expr}, 'empty')"


def _flat_columns() -> list:
    return ["vintage_id", "page_no", *_MATCH_KEY_TYPES, *named(**EXPORT_COLUMNS)]


def flat_matches(responses: DataFrame) -> DataFrame:
    """Flatten each match into its position and the export columns, converting zeros and empty strings to null."""
    return api.matches(responses, api.MATCHES_ZEROS_AS_NULLS).select(_flat_columns())


def get_first_matches(matches: DataFrame) -> DataFrame:
    """Return the first match for each vintage in result page order."""
    return earliest_per_group(
        matches.where("vintage_id IS NOT NULL"),
        ["vintage_id"],
        ["page_no", *_MATCH_KEY_TYPES],
    ).selectExpr(*EXPORT_COLUMNS)


def _summary_columns() -> list:
    string_columns = named(
        title=fill_empty_placeholder("vintage.name"),
        grade=fill_empty_placeholder("vintage.statistics.ratings_average"),
        score=fill_empty_placeholder("vintage.statistics.ratings_count"),
        country=fill_empty_placeholder("vintage.wine.region.country.name"),
        img_url=urls.with_http(IMAGE_URL),
        winery=fill_empty_placeholder("vintage.wine.winery.name"),
        region=fill_empty_placeholder("vintage.wine.region.name"),
        regional_styles=fill_empty_placeholder("vintage.wine.style.name"),
        food=join_non_null("vintage.wine.style.food.name", "|"),
    )
    return [*_MATCH_KEY_TYPES, "vintage_id", "url", *string_columns]


def summarize_matches(responses: DataFrame) -> DataFrame:
    """Return each match's summary fields as strings, preserving the service's number formatting."""
    return api.matches(responses, api.MATCHES_NUMBERS_AS_STRINGS).select(
        _summary_columns()
    )


def with_details(
    summaries: DataFrame, detail_fetches: DataFrame, match_count: int | None = None
) -> DataFrame:
    """Add grapes, acidity and alcohol from each match's latest detail document.

    Passing ``match_count`` allows documents for other vintages to be filtered out before the shuffle.
    """
    detail_columns = named(
        grapes=DETAIL_GRAPES, acidity="wine.style.acidity", alcohol="wine.alcohol"
    )
    details = api.details(detail_fetches, api.DETAIL_NUMBERS_AS_STRINGS).select(
        "vintage_id", *api.FETCH_ORDER, *detail_columns
    )
    latest_details = latest_per_group(
        prefilter_by_keys(details, summaries, "vintage_id", match_count),
        ["vintage_id"],
        api.FETCH_ORDER,
    )
    enriched = lookup_join_non_null(
        summaries,
        latest_details.drop(*api.FETCH_ORDER),
        "vintage_id",
        list(_MATCH_KEY_TYPES),
    )
    return enriched.withColumns(
        to_columns(
            acidity=fill_empty_placeholder("acidity"),
            alcohol=fill_empty_placeholder("alcohol"),
        )
    )


def with_images(
    summaries: DataFrame,
    images: DataFrame,
    image_urls: DataFrame,
    url_count: int | None = None,
) -> DataFrame:
    """Add the latest image bytes fetched for each match's ``img_url``, which must appear in ``image_urls``.

    The latest fetches are selected without their bytes, so each image is shuffled only once. Images for other URLs are
    filtered out first if ``url_count``, the row count of ``image_urls``, is given and small enough to broadcast.
    """
    images = prefilter_by_keys(
        images.withColumnRenamed("url", "img_url"), image_urls, "img_url", url_count
    )
    fetched = images.where("image_bytes IS NOT NULL").select(
        "img_url", *api.FETCH_ORDER
    )
    latest_fetches = latest_per_group(fetched, ["img_url"], api.FETCH_ORDER).select(
        "img_url", "fetch_id"
    )
    with_fetch_ids = lookup_join_non_null(
        summaries, latest_fetches, "img_url", list(_MATCH_KEY_TYPES)
    )
    image_contents = images.selectExpr("fetch_id", "image_bytes AS img_content")
    return lookup_join_non_null(
        with_fetch_ids, image_contents, "fetch_id", list(_MATCH_KEY_TYPES)
    ).drop("fetch_id")


def _read_new_summaries(
    spark: SparkSession, data_dir: str, table: Table
) -> api.ParsedResponses:
    """Parse the responses not yet loaded into the table, quarantining malformed ones in a sibling directory."""
    responses = load(spark, data_dir, "explore_responses", spread=True)
    if table.exists():
        responses = anti_join_on_key(responses, table.read(), "response_id")
    parsed = api.parse_and_materialize_responses(
        responses, api.MATCHES_NUMBERS_AS_STRINGS, _summary_columns()
    )
    set_aside(parsed.malformed, f"{table.folder.path}_malformed", "response_id")
    return parsed


@job
def export_vintages_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_page: int | None = None,
    last_page: int | None = None,
) -> DataFrame:
    """Export one CSV row per vintage in the given page range (all pages by default) and return the rows read back.

    Keeps each vintage's first match in page order. Zeros and empty strings, which the service uses for "unknown",
    become null. Malformed responses and matches without an id are quarantined in sibling directories.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/vintages_csv"
    responses = load(spark, data_dir, "explore_responses", spread=True).where(
        between("page_no", first_page, last_page)
    )
    matches, _, malformed = api.parse_and_materialize_responses(
        responses, api.MATCHES_ZEROS_AS_NULLS, _flat_columns()
    )
    set_aside(malformed, f"{path}_malformed", "response_id")
    set_aside(matches.where("vintage_id IS NULL"), f"{path}_without_id", "response_id")
    vintages = get_first_matches(matches)
    export(vintages, path)
    return read_export(spark, path, vintages.schema)


@job
def load_red_wines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new matches with their details and images to the red wine table, and return the table.

    In addition to its 13 data columns, the table stores each row's source response and position for lineage.
    """
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/red_wines",
        record(RED_WINES_SCHEMA, **_MATCH_KEY_TYPES),
    )
    batch = _read_new_summaries(spark, data_dir, table)
    enriched = with_details(
        batch.matches, load(spark, data_dir, "vintage_details"), batch.size
    )
    wines = with_images(
        enriched, load(spark, data_dir, "label_images"), batch.matches, batch.size
    )
    table.append(wines.selectExpr(*table.schema.names))
    return table.read().selectExpr(*_MATCH_KEY_TYPES, *RED_WINES_SCHEMA.names)


@job
def load_early_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new matches with their details to a table with the legacy bottle schema, and return its contents."""
    column_mapping = {
        "name": "title",
        "pays": "country",
        "domaine": "winery",
        "cepage": "grapes",
        "degre_alcool": "alcohol",
        "viticulture": "regional_styles",
        "website": "'ratings'",
        "url": "url",
    }
    path = table_path(resolve_output_dir(spark, output_dir), "early_bottles")
    loader = ExactlyOnceLoader(
        spark, path, record(LEGACY_BOTTLES_SCHEMA, **_MATCH_KEY_TYPES), "response_id"
    )
    sanitized_columns = named(
        **{name: T.quotes_to_spaces(expr) for name, expr in column_mapping.items()}
    )
    batch = _read_new_summaries(spark, data_dir, loader.table)
    enriched = with_details(
        batch.matches, load(spark, data_dir, "vintage_details"), batch.size
    )
    loader.load(enriched.select(*_MATCH_KEY_TYPES, *sanitized_columns))
    return loader.table.read().selectExpr(*_MATCH_KEY_TYPES, *column_mapping)
