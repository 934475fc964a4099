"""Review jobs: user reviews of vintages and app store reviews of wine cellar apps."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.dates import format_day_month_year, utc_month
from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import (
    latest_per_group,
    leading,
    lookup_join,
    explode_with_position,
)
from cuverie.operators.ordered import compute_median_bounds
from cuverie.registry import job
from cuverie.sinks.exports import export, read_export
from cuverie.sinks.tables import publish
from cuverie.sources.ratings_api import FETCH_ORDER, get_latest_matches
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

_PAGINATION_KEY = ("vintage_ref", "vintage_year")

IS_NEGATIVE_REVIEW = "rating <= 2"
IS_POSITIVE_REVIEW = "rating >= 4"


def extract_user_reviews(rating_pages: DataFrame) -> DataFrame:
    """Return one row per review, reading each vintage's pages from page 1 until the first missing or empty page."""
    fetched = rating_pages.where("reviews IS NOT NULL AND page_no >= 1")
    page_key = [*_PAGINATION_KEY, "page_no"]
    page_sizes = latest_per_group(
        fetched.select(*page_key, *FETCH_ORDER, *named(listed="size(reviews)")),
        page_key,
        FETCH_ORDER,
    )
    # Each non-empty page marks itself as full and emits the next page and page 1 as candidate gaps. The first gap ends pagination.
    page_markers = "stack(3, bigint(page_no), true, page_no + 1L, false, 1L, false) AS (page, full)"
    end_pages = (
        page_sizes.where("listed > 0")
        .selectExpr(*_PAGINATION_KEY, page_markers)
        .groupBy(*_PAGINATION_KEY, "page")
        .agg(*named(full="bool_or(full)"))
        .where("NOT full")
        .groupBy(*_PAGINATION_KEY)
        .agg(*named(end_page="min(page)"))
    )
    valid_pages = lookup_join(
        latest_per_group(fetched, page_key, FETCH_ORDER),
        end_pages,
        _PAGINATION_KEY,
        "inner",
    ).where("page_no < end_page")
    return explode_with_position(valid_pages, "reviews", "review", *page_key).select(
        *page_key, "position", "review.*"
    )


def flatten_app_reviews(app_reviews: DataFrame) -> DataFrame:
    """Flatten app reviews, returning the developer response and review date as strings."""
    return app_reviews.selectExpr(
        "app_id",
        "app_name",
        "title",
        "review",
        "developer_response.body AS developer_response",
        "rating",
        f"{format_day_month_year('posted_at')} AS review_date",
    )


@job
def collect_vintage_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user reviews table.

    Uses the latest successful fetch of each page. Reviews repeated by pagination are not deduplicated.
    """
    reviews = extract_user_reviews(load(spark, data_dir, "rating_pages"))
    return publish(reviews, f"{resolve_output_dir(spark, output_dir)}/vintage_ratings")


@job
def vintage_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user reviews per vintage, dropping pagination duplicates, and add the service's published average."""
    reviews = extract_user_reviews(load(spark, data_dir, "rating_pages"))
    rating_counts = materialize(
        reviews.select("vintage_ref", "rating", "note", "created_at")
        .distinct()
        .groupBy("vintage_ref", "rating")
        .agg(
            *named(
                n="count(*)",
                noted=f"count_if({T.trim('note')} <> '')",
                last_at="max(created_at)",
            )
        )
    )
    totals = rating_counts.groupBy("vintage_ref").agg(
        *named(
            reviews="sum(n)",
            with_note="sum(noted)",
            mean_rating="sum(rating * n) / sum(n) FILTER (WHERE rating IS NOT NULL)",
            last_review_at="max(last_at)",
        )
    )
    published_ratings = get_latest_matches(
        load(spark, data_dir, "explore_responses", spread=True),
        published_rating="nullif(vintage.statistics.ratings_average, 0D)",
    ).selectExpr("string(vintage_id) AS vintage_ref", "published_rating")
    return (
        totals.join(
            compute_median_bounds(rating_counts, ["vintage_ref"], "rating", weight="n"),
            "vintage_ref",
            "left",
        )
        .join(published_ratings, "vintage_ref", "left")
        .selectExpr(
            "vintage_ref",
            "reviews",
            "with_note",
            "mean_rating",
            "(lower_middle + upper_middle) / 2 AS median_rating",
            "last_review_at",
            "published_rating",
        )
    )


@job
def export_app_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export app reviews as Parquet or CSV, partitioned by app, and return the data read back from the export.

    Partitions by ``app_id`` because app names may be empty or contain characters that are invalid in file paths.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/app_reviews"
    reviews = flatten_app_reviews(load(spark, data_dir, "app_reviews"))
    export(reviews, path, file_format, folder_per="app_id")
    return read_export(spark, path, reviews.schema, file_format)


@job
def app_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, complaints and developer responses per app and month, with a three-calendar-month rolling mean.

    Exact duplicates are dropped. A complaint is a rating of 2 or less, and ``trailing_mean`` weights all reviews equally.
    """
    aggregates = named(
        reviews="count(*)",
        stars="sum(rating)",
        complaints=f"count_if({IS_NEGATIVE_REVIEW})",
        answered="count(developer_response.body)",
    )
    reviews = load(spark, data_dir, "app_reviews").distinct()
    monthly = reviews.groupBy("app_id", *named(month_start=utc_month("posted_at"))).agg(
        *aggregates
    )
    # Each window partition has one row per calendar month, so popular apps don't cause skew.
    trailing_window = "OVER (PARTITION BY app_id ORDER BY 12 * year(month_start) + month(month_start) RANGE 2 PRECEDING)"
    return monthly.selectExpr(
        "app_id",
        "month_start",
        "reviews",
        "stars / reviews AS mean_rating",
        "complaints",
        "answered",
        f"sum(stars) {trailing_window} / sum(reviews) {trailing_window} AS trailing_mean",
    )


@job
def app_complaint_terms(
    spark: SparkSession, data_dir: str, terms: int = 20
) -> DataFrame:
    """Return the terms that best distinguish each app's negative reviews from its positive ones.

    ``contrast`` is the ratio of negative to positive reviews containing the term, with add-one smoothing. A term must
    have at least four letters and appear in at least two negative reviews.
    """
    tokens = T.extract_all_groups(
        "lower(concat_ws(' ', title, review))", r"\p{L}{4,}", 0
    )
    term_counts = (
        load(spark, data_dir, "app_reviews")
        .where(f"{IS_NEGATIVE_REVIEW} OR {IS_POSITIVE_REVIEW}")
        .distinct()
        .selectExpr("app_id", "rating", f"explode(array_distinct({tokens})) AS term")
        .groupBy("app_id", "term")
        .agg(
            *named(
                bad_reviews=f"count_if({IS_NEGATIVE_REVIEW})",
                good_reviews=f"count_if({IS_POSITIVE_REVIEW})",
            )
        )
        .where("bad_reviews >= 2")
        .withColumns(to_columns(contrast="(bad_reviews + 1) / (good_reviews + 1)"))
    )
    top_terms = leading(
        term_counts, ["app_id"], "contrast DESC, bad_reviews DESC, term", terms
    )
    return top_terms.select(
        "app_id", "place", "term", "bad_reviews", "good_reviews", "contrast"
    )
