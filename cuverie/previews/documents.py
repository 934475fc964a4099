"""Previews of the steps that flatten search responses, app reviews and CSV files into tables."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import urls
from cuverie.functions.dates import format_day_month_year
from cuverie.functions.sql import between, named
from cuverie.plans import vintages
from cuverie.plans.fetching import parse_relay_records
from cuverie.plans.reviews import flatten_app_reviews
from cuverie.plans.search import Search, search_vintages
from cuverie.previews import preview_rule
from cuverie.registry import job
from cuverie.sources import ratings_api as api
from cuverie.sources.tables import load

_MATCH_KEY = ("response_id", "position")


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "explore_responses", spread=True)


@job
def scan_json_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and vintage id of every match in the well-formed search responses."""
    return api.matches(_load_responses(spark, data_dir)).select(
        *_MATCH_KEY, "page_no", "vintage_id"
    )


@job
def page_range(
    spark: SparkSession, data_dir: str, first_page: int = 1, last_page: int | None = 9
) -> DataFrame:
    """Flag whether each match falls within the given export page range."""
    return scan_json_docs(spark, data_dir).select(
        "*", *named(in_range=between("page_no", first_page, last_page))
    )


@job
def key_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which optional fields are present in each match."""
    presence_flags = named(
        has_style="vintage.wine.style IS NOT NULL",
        has_picture="map_contains_key(vintage.image.variations, 'bottle_medium') IS TRUE",
        has_rankings="vintage.top_list_rankings IS NOT NULL",
    )
    return api.matches(_load_responses(spark, data_dir)).select(
        *_MATCH_KEY, *presence_flags
    )


@job
def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all matches to the CSV export schema, without deduplicating."""
    return vintages.flat_matches(_load_responses(spark, data_dir))


@job
def collect_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the grape names and top list names from each match."""
    return flatten_matches(spark, data_dir).select(
        *_MATCH_KEY, "grapes", "top_list_rankings"
    )


@job
def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the bottle image in each match's image variations."""
    return flatten_matches(spark, data_dir).select(*_MATCH_KEY, "image")


@job
def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate matches for export, keeping the first per vintage in page order."""
    return vintages.get_first_matches(flatten_matches(spark, data_dir))


@job
def flatten_matches_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all matches to the red wine table's string columns, before enrichment with details and images."""
    return vintages.summarize_matches(_load_responses(spark, data_dir))


@job
def json_first_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name fields from each match, defaulting to ``empty`` when missing."""
    return flatten_matches_short(spark, data_dir).select(
        *_MATCH_KEY, "title", "winery", "region", "country"
    )


@job
def join_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each match's food pairings into one string."""
    return flatten_matches_short(spark, data_dir).select(*_MATCH_KEY, "food")


@job
def strip_leading_slashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the image URLs in the matches to HTTP URLs."""
    image_urls = api.matches(_load_responses(spark, data_dir)).select(
        *named(address=vintages.IMAGE_URL)
    )
    return preview_rule(image_urls, urls.with_http("address"))


@job
def enrich_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each match with fields from its vintage's latest detail document."""
    enriched = vintages.with_details(
        flatten_matches_short(spark, data_dir), load(spark, data_dir, "vintage_details")
    )
    return enriched.select(*_MATCH_KEY, "grapes", "acidity", "alcohol")


@job
def catalog_search(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Return the vintages that match the search criteria, before sorting and pagination."""
    return search_vintages(_load_responses(spark, data_dir), search)


@job
def review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten app reviews to their export schema."""
    return flatten_app_reviews(load(spark, data_dir, "app_reviews"))


@job
def format_date_dmy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format app review timestamps as the day-month-year dates used in the export."""
    return preview_rule(
        load(spark, data_dir, "app_reviews").select("posted_at"),
        format_day_month_year("posted_at"),
    )


@job
def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the proxy list CSV files, adding an endpoint for valid records."""
    records = parse_relay_records(load(spark, data_dir, "proxy_lists", spread=True))
    return records.select("list_id", "position", "host", "port", "endpoint")
