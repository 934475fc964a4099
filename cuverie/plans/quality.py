"""Data quality checks that detect source layout changes and schema drift before they leave a column empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.functions import text as T
from cuverie.functions.dates import utc_week
from cuverie.functions.sql import (
    PRECEDING_ROWS_FRAME,
    literal,
    literal_list,
    named,
    stack_rows,
    case_when,
)
from cuverie.operators.groups import latest_per_group, lookup_join
from cuverie.operators.json_documents import json_paths
from cuverie.plans.collection import (
    SHOPS,
    extract_attribute_pairs,
    extract_bottles,
    get_shop_fields,
)
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS
from cuverie.shops import PRODUCT_LAYOUTS
from cuverie.sources.ratings_api import FETCH_ORDER
from cuverie.sources.tables import load
from cuverie.workspace import materialize

# Missing-value placeholders in the raw table, keyed by the output column that counts them.
PLACEHOLDERS = {
    "blanks": "",
    "none_texts": "None",
    "null_texts": "NULL",
    "empty_texts": "empty",
    "dashes": "-",
}


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated values, nulls and each missing-value placeholder per shop and raw table field.

    Values are trimmed before classification. The counts for each field sum to the shop's row count.
    """
    fields = {name: name for name in BOTTLE_FIELDS if name != "website"}
    value_counts = (
        load(spark, data_dir, "crawled_bottles", spread=True)
        .selectExpr("website", stack_rows(fields, "field", "raw"))
        .groupBy("website", "field", *named(value=T.trim("raw")))
        .agg(*named(n="count(*)", chars="max(length(raw))"))
    )
    is_populated = f"value NOT IN ({literal_list(PLACEHOLDERS.values())})"
    placeholder_conditions = {
        name: f"value = {literal(text)}" for name, text in PLACEHOLDERS.items()
    }
    conditions = {
        "nulls": "value IS NULL",
        **placeholder_conditions,
        "filled": is_populated,
    }
    count_exprs = {
        name: f"sum(if({condition}, n, 0))" for name, condition in conditions.items()
    }
    return value_counts.groupBy("website", "field").agg(
        *named(
            **count_exprs,
            distinct_filled=f"count_if({is_populated})",
            max_chars="max(chars)",
        )
    )


@job
def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's weekly fill rate across a shop's pages, alongside the rate over all previous weeks.

    A field whose ``coverage`` falls below its ``earlier_coverage`` has probably moved in a site redesign.
    """
    fields = [name for name in BOTTLE_FIELDS if name not in ("url", "website")]
    weekly = (
        extract_bottles(load(spark, data_dir, "product_pages", spread=True))
        .groupBy("website", *named(week_start=utc_week("fetched_at")))
        .agg(*named(captures="count(*)", **{name: f"count({name})" for name in fields}))
        .selectExpr(
            "website",
            "week_start",
            "captures",
            stack_rows({name: name for name in fields}, "field", "filled"),
        )
        .where(
            case_when(
                "website",
                {
                    shop: f"field IN ({literal_list(get_shop_fields(shop))})"
                    for shop in SHOPS
                },
            )
        )
    )
    # Each window partition has one row per calendar week, regardless of shop size.
    prior_weeks_window = (
        f"OVER (PARTITION BY website, field ORDER BY week_start {PRECEDING_ROWS_FRAME})"
    )
    return weekly.selectExpr(
        "website",
        "week_start",
        "field",
        "captures",
        "filled",
        "filled / captures AS coverage",
        f"sum(filled) {prior_weeks_window} / sum(captures) {prior_weeks_window} AS earlier_coverage",
    )


@job
def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attribute labels that are not mapped to any field, with their first-seen time and most frequent value.

    A label that appears on the day a field's coverage drops is usually that field's new name.
    """
    is_mapped = {
        shop: layout.labels.knows("label")
        for shop, layout in PRODUCT_LAYOUTS.items()
        if layout.labels
    }
    pairs = extract_attribute_pairs(load(spark, data_dir, "product_pages", spread=True))
    unmapped = materialize(pairs.where(f"NOT {case_when('website', is_mapped)}"))
    keys = ["website", "label"]
    stats = unmapped.groupBy(*keys).agg(
        *named(captures="count(DISTINCT capture_id)", first_seen_at="min(fetched_at)")
    )
    value_counts = (
        unmapped.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(*named(n="count(*)"))
    )
    return stats.join(
        value_counts.groupBy(*keys).agg(
            *named(usual_value="min_by(value, (-n, value))")
        ),
        keys,
        "left",
    )


@job
def api_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the ratings API responses, with its frequency and first-seen time.

    Paths have the form ``explore_vintage.matches[].price``. New paths, or new types for existing paths, indicate drift
    from the declared schemas.
    """
    searches, details = (
        load(spark, data_dir, name, spread=True).selectExpr(
            f"'{name}' AS source", "fetched_at", "http_status", "body"
        )
        for name in ("explore_responses", "vintage_details")
    )
    successful_responses = searches.union(details).where(
        "http_status = 200 AND body IS NOT NULL"
    )
    return (
        successful_responses.select(
            "source", "fetched_at", F.inline(json_paths("body"))
        )
        .groupBy("source", "path", "json_type")
        .agg(
            *named(
                occurrences="sum(values)",
                documents="count(*)",
                first_seen_at="min(fetched_at)",
            )
        )
    )


@job
def duplicate_label_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with identical images and choose a canonical URL. Only digests are shuffled, never image bytes."""
    images = load(spark, data_dir, "label_images").where("length(image_bytes) > 0")
    digests = images.select(
        "url",
        *FETCH_ORDER,
        *named(
            digest="unhex(sha2(image_bytes, 256))", size_bytes="length(image_bytes)"
        ),
    )
    latest = materialize(latest_per_group(digests, ["url"], FETCH_ORDER))
    duplicates = (
        latest.groupBy("digest")
        .agg(*named(keep_url="min(url)", copies="count(*)"))
        .where("copies > 1")
    )
    return lookup_join(latest, duplicates, ["digest"], "inner").select(
        "url", "keep_url", "copies", "size_bytes"
    )
