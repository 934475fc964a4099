"""Build the inputs for the next fetch: failed URLs to retry, missing pages, and proxies to use."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.sql import PRECEDING_ROWS_FRAME, to_columns, named, stack_rows
from cuverie.operators.groups import lookup_join
from cuverie.plans.listings import walked_listings
from cuverie.registry import job
from cuverie.sinks.loading import set_aside
from cuverie.sinks.tables import publish
from cuverie.sources.captures import IS_USABLE_CAPTURE
from cuverie.sources.csv_files import records
from cuverie.sources.ratings_api import MATCH_COUNT, IS_WELL_FORMED
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

# Maps each fetch attempt table to its (id column, content column).
ATTEMPT_TABLES = {
    "listing_pages": ("capture_id", "html"),
    "product_pages": ("capture_id", "html"),
    "explore_responses": ("response_id", "body"),
    "vintage_details": ("fetch_id", "body"),
}

# Pagination limit: the highest result page to fetch for any search.
LAST_SEARCH_PAGE = 30000


def parse_relay_records(files: DataFrame) -> DataFrame:
    """Parse proxy CSV files into records with an ``endpoint`` column, which is null for invalid records."""
    endpoint_expr = f"concat(nullif(trim(host), ''), ':', {T.full_match_or_null('trim(port)', '[0-9]+')})"
    return records(files, "csv_text", ["host", "port"]).withColumns(
        to_columns(endpoint=endpoint_expr)
    )


def search_pages(responses: DataFrame) -> DataFrame:
    """Aggregate responses by search and requested page.

    ``tries`` counts the requests, ``held`` is true if any response has a match count, and ``never_empty`` is true if
    all match counts are positive. Page numbers are clamped to just outside the pagination range, which bounds the
    number of rows per search.
    """
    match_counts = responses.selectExpr(
        "search_key",
        f"greatest(-1, least(page_no, {LAST_SEARCH_PAGE + 1})) AS page",
        f"CASE WHEN {IS_WELL_FORMED} THEN {MATCH_COUNT} END AS matches",
    )
    aggregates = named(
        tries="count(*)", held="count(matches) > 0", never_empty="min(matches) > 0"
    )
    return match_counts.groupBy("search_key", "page").agg(*aggregates)


def find_page_gaps(pages: DataFrame) -> DataFrame:
    """Find contiguous ranges of expected but missing pages in the output of ``search_pages``."""
    window_spec = "PARTITION BY search_key ORDER BY page"
    windowed = pages.withColumns(
        to_columns(
            gap_start=f"greatest(max(if(held, page, NULL)) OVER ({window_spec} {PRECEDING_ROWS_FRAME}), 0) + 1",
            is_last=f"lead(page) OVER ({window_spec}) IS NULL",
        )
    )
    # A failed page belongs to the gap that starts after the previous successful page; a successful page closes it.
    failed_attempts = (
        f"if(NOT held AND page BETWEEN 1 AND {LAST_SEARCH_PAGE}, tries, 0)"
    )
    current_gap = f"gap_start, if(held, page - 1, page), {failed_attempts}"
    # If a search's last page was never empty, the page after it also counts as missing.
    trailing_gap = "if(is_last AND never_empty, page + 1, NULL), page + 1, 0L"
    return (
        windowed.selectExpr(
            "search_key",
            f"stack(2, {current_gap}, {trailing_gap}) AS (from_page, to_page, attempts)",
        )
        .groupBy("search_key", "from_page")
        .agg(
            *named(
                to_page=f"least(max(to_page), {LAST_SEARCH_PAGE})",
                attempts="sum(attempts)",
            )
        )
        .where("from_page BETWEEN 1 AND to_page")
    )


@job
def read_proxy_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct ``host:port`` proxies in the CSV files, with occurrence counts and last-seen timestamps.

    Header names vary, so host and port are taken from the first two fields. A record without a host or a numeric port
    goes to ``relays_quarantine``.
    """
    proxies = materialize(
        parse_relay_records(load(spark, data_dir, "proxy_lists", spread=True))
    )
    invalid = proxies.where("endpoint IS NULL").select("list_id", "position", "record")
    set_aside(
        invalid, f"{resolve_output_dir(spark, output_dir)}/relays_quarantine", "list_id"
    )
    aggregates = named(
        records="count(*)",
        lists="count(DISTINCT list_id)",
        last_seen_at="max(fetched_at)",
    )
    return proxies.where("endpoint IS NOT NULL").groupBy("endpoint").agg(*aggregates)


@job
def fetch_retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the URLs whose last attempt failed, with the number of failures since their last success.

    An attempt succeeds if it has status 200 and a body; validating the body is left to downstream jobs.
    ``source`` is the name of the table that the attempts came from.
    """
    attempt_dfs = (
        load(spark, data_dir, table_name).selectExpr(
            f"'{table_name}' AS source",
            "url",
            f"struct(fetched_at, {id_col} AS id, http_status) AS attempt",
            f"http_status <=> 200 AND {content_col} IS NOT NULL AS succeeded",
        )
        for table_name, (id_col, content_col) in ATTEMPT_TABLES.items()
    )
    attempts = materialize(reduce(DataFrame.union, attempt_dfs))
    key_cols = ["source", "url"]
    failing_urls = (
        attempts.groupBy(*key_cols)
        .agg(
            *named(
                last_try="max(attempt)",
                last_success="max(attempt) FILTER (WHERE succeeded)",
            )
        )
        .where("last_try IS DISTINCT FROM last_success")
    )
    retry_queue = (
        lookup_join(attempts.where("NOT succeeded"), failing_urls, key_cols, "inner")
        .where("last_success IS NULL OR attempt > last_success")
        .groupBy(*key_cols, "last_try", "last_success")
        .agg(*named(failures="count(DISTINCT attempt.id)"))
        .selectExpr(
            *key_cols,
            "failures",
            "last_try.http_status AS last_status",
            "last_try.fetched_at AS last_tried_at",
            "last_success.fetched_at AS last_success_at",
        )
    )
    return publish(retry_queue, f"{resolve_output_dir(spark, output_dir)}/retry_queue")


@job
def search_page_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranges of missing result pages for each search, so that an interrupted run can resume.

    A page counts as fetched once a response contains a match list, even an empty one. ``attempts`` counts the requests
    already made for a range.
    """
    gaps = find_page_gaps(
        search_pages(load(spark, data_dir, "explore_responses", spread=True))
    )
    return publish(gaps, f"{resolve_output_dir(spark, output_dir)}/search_gaps")


@job
def crawl_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the URLs that are reachable from the start pages and have no usable capture yet.

    ``kind`` is 'listing' or 'product'. Pagination stops at a page without products, even if it has a next-page link.
    """
    listings = load(spark, data_dir, "listing_pages", spread=True)
    products = load(spark, data_dir, "product_pages")
    outlink_exprs = {
        "listing": "array(if(size(product_urls) > 0, next_url, NULL))",
        "product": "product_urls",
    }
    reachable_urls = (
        walked_listings(listings)
        .selectExpr("website", stack_rows(outlink_exprs, "kind", "urls"))
        .selectExpr("website", "kind", "explode(urls) AS url")
        .where("url IS NOT NULL")
        .union(listings.where("is_start").selectExpr("website", "'listing'", "url"))
    )
    captured_urls = listings.where(IS_USABLE_CAPTURE).selectExpr(
        "website", "'listing' AS kind", "url"
    )
    captured_urls = captured_urls.union(
        products.where(IS_USABLE_CAPTURE).selectExpr("website", "'product'", "url")
    )
    frontier = reachable_urls.distinct().join(
        captured_urls.distinct(), ["website", "kind", "url"], "left_anti"
    )
    return publish(frontier, f"{resolve_output_dir(spark, output_dir)}/crawl_frontier")
