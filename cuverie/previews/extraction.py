"""Previews of the steps that extract the raw table from captured pages."""

from pyspark.sql import DataFrame, SparkSession

from cuverie import shops
from cuverie.functions import arrays, numbers, urls
from cuverie.functions import text as T
from cuverie.functions.arrays import first
from cuverie.functions.sql import named
from cuverie.operators.extraction import Field, extract, locate
from cuverie.operators.groups import (
    latest_per_group,
    lookup_join,
    explode_with_position,
)
from cuverie.plans.collection import (
    extract_attribute_pairs,
    collect_shops,
    extract_bottles,
    locate_products,
)
from cuverie.plans.listings import locate_listings, wanted_products
from cuverie.previews import preview_rule
from cuverie.registry import job
from cuverie.sources.captures import IS_USABLE_CAPTURE, deduplicate_captures, usable
from cuverie.sources.tables import load, table_path
from cuverie.workspace import resolve_output_dir


def _load_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "product_pages", spread=True)


def _load_listings(spark: SparkSession, data_dir: str, *shop_names: str) -> DataFrame:
    return deduplicate_captures(
        locate_listings(
            usable(load(spark, data_dir, "listing_pages", spread=True), shop_names)
        )
    )


def _extract_per_capture(
    spark: SparkSession, data_dir: str, shop: str, **values: str
) -> DataFrame:
    """Evaluate SQL expressions over the ``hits`` and ``entries`` columns of each of a shop's captures."""
    return deduplicate_captures(
        locate_products(_load_product_pages(spark, data_dir), [shop]).select(
            "capture_id", *named(**values)
        )
    )


def _extract_values(
    spark: SparkSession, data_dir: str, shop: str, **values: str
) -> DataFrame:
    return _extract_per_capture(spark, data_dir, shop, **values).drop("capture_id")


def _label_expressions(shop: str) -> dict[str, str]:
    return shops.PRODUCT_LAYOUTS[shop].labels.values()


def _extract_all_hits(spark: SparkSession, data_dir: str, locator: str) -> DataFrame:
    page_hits = locate(load(spark, data_dir, "pages", spread=True), {"found": locator})
    return explode_with_position(page_hits, "hits.found", "value", "page_id")


def _extract_first_hit(spark: SparkSession, data_dir: str, locator: str) -> DataFrame:
    return extract(
        load(spark, data_dir, "pages", spread=True), [Field("value", locator)]
    ).select("page_id", "value")


@job
def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable product captures, deduplicated, with their HTML length."""
    captures = load(spark, data_dir, "product_pages").where(IS_USABLE_CAPTURE)
    return deduplicate_captures(
        captures.selectExpr("capture_id", "website", "url", "length(html) AS chars")
    )


@job
def union_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl seed URLs for all shops."""
    return (
        load(spark, data_dir, "listing_pages")
        .where("is_start")
        .select("website", "url")
        .distinct()
    )


@job
def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product captures reachable from the seed URLs."""
    reachable_products = wanted_products(
        load(spark, data_dir, "listing_pages", spread=True)
    )
    return lookup_join(
        scan_pages(spark, data_dir), reachable_products, ["website", "url"], "inner"
    )


@job
def absolute_url(
    spark: SparkSession, data_dir: str, shop: str = "auction"
) -> DataFrame:
    """Convert a shop's product links to absolute URLs."""
    links = (
        _load_listings(spark, data_dir, shop)
        .selectExpr("explode_outer(hrefs) AS href")
        .where("href IS NOT NULL")
    )
    return preview_rule(
        links, urls.prefix_url(shops.LISTING_LAYOUTS[shop].root, "href")
    )


@job
def next_page_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next page number for shops with numbered pagination."""
    return preview_rule(
        _load_listings(spark, data_dir, "merchant", "boutique").select("pager"),
        shops.following_page("pager"),
    )


@job
def following_sibling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link after the active page for shops with link-based pagination."""
    return _load_listings(spark, data_dir, "cellar", "curio").selectExpr(
        "capture_id", "website", "url", "pager AS next_url"
    )


@job
def html_text_first(
    spark: SparkSession, data_dir: str, locator: str = "h1"
) -> DataFrame:
    """Extract the text of a locator's first match on each page."""
    return _extract_first_hit(spark, data_dir, locator)


@job
def html_text_all(
    spark: SparkSession, data_dir: str, locator: str = "nav a"
) -> DataFrame:
    """Extract the text of every locator match on each page, in order."""
    return _extract_all_hits(spark, data_dir, locator)


@job
def html_attr(
    spark: SparkSession, data_dir: str, selector: str = "a", attribute: str = "href"
) -> DataFrame:
    """Extract an attribute from every element matching a selector on each page."""
    return _extract_all_hits(spark, data_dir, f"{selector}@{attribute}")


@job
def html_descendant_text(
    spark: SparkSession, data_dir: str, selector: str = "footer"
) -> DataFrame:
    """Extract all descendant text of a selector's first match on each page, decoding HTML entities."""
    return _extract_first_hit(spark, data_dir, f"{selector}::all")


@job
def nth_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first, second, third and last breadcrumb from each market page; the third is the region."""
    positions = {"first": 1, "second": 2, "third": 3, "last": -1}
    return _extract_per_capture(
        spark,
        data_dir,
        "market",
        **{name: arrays.nth("hits.region", n) for name, n in positions.items()},
    )


@job
def class_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the wine colour from each market badge's CSS class."""
    return preview_rule(
        _extract_values(spark, data_dir, "market", css=first("hits.color")),
        shops.color_from_class("css"),
    )


@job
def concat_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the two image URLs on each market page."""
    return _extract_per_capture(
        spark, data_dir, "market", image=shops.PRODUCT_LAYOUTS["market"].fields["image"]
    )


@job
def fallback_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each merchant page's main image, falling back to the alternate image."""
    images = _extract_values(
        spark,
        data_dir,
        "merchant",
        main=first("hits.image"),
        other=first("hits.other_image"),
    )
    return preview_rule(images, T.first_non_empty("main", "other"))


@job
def last_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fallback vintage from each merchant product name, used when the page has none."""
    return preview_rule(
        _extract_values(spark, data_dir, "merchant", name=first("hits.name")),
        shops.vintage_from_name("name"),
    )


@job
def price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the amount from each price string on merchant pages."""
    prices = _extract_values(spark, data_dir, "merchant", price=shops.MERCHANT_PRICE)
    return preview_rule(prices, shops.amount_before_currency("price"))


@job
def zip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the terms and descriptions on each merchant page by position."""
    entries = _extract_per_capture(spark, data_dir, "merchant", entries="entries")
    return explode_with_position(entries, "entries", "entry", "capture_id").select(
        "capture_id", "position", "entry.*"
    )


@job
def attribute_pivot_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each merchant page's attributes into columns, matching known labels exactly."""
    return _extract_per_capture(
        spark, data_dir, "merchant", **_label_expressions("merchant")
    )


@job
def attribute_pivot_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each boutique page's attributes into columns, matching labels that contain a known keyword."""
    return _extract_per_capture(
        spark, data_dir, "boutique", **_label_expressions("boutique")
    )


@job
def last_value_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each product page's attributes, keeping the last value per label."""
    pairs = extract_attribute_pairs(_load_product_pages(spark, data_dir)).where(
        "label IS NOT NULL"
    )
    return latest_per_group(
        pairs.select("capture_id", "label", "position", "value"),
        ["capture_id", "label"],
        ["position"],
    )


@job
def kv_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lines on boutique pages into label and value."""
    lines = _extract_values(spark, data_dir, "boutique", lines="hits.lines").selectExpr(
        "explode_outer(lines) AS line"
    )
    return preview_rule(
        lines.where("line IS NOT NULL"), T.parse_label_value("line")
    ).select("line", "occurs", "result.*")


@job
def color_from_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the wine colour from each boutique caption."""
    return preview_rule(
        _extract_values(spark, data_dir, "boutique", caption=first("hits.color")),
        shops.color_from_caption("caption"),
    )


@job
def regexp_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bottle size from each boutique price caption."""
    captions = _extract_values(
        spark, data_dir, "boutique", caption=first("hits.bottle_size")
    )
    return preview_rule(captions, shops.size_from_caption("caption"))


@job
def after_last_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the blend from the grape line on each boutique page."""
    return preview_rule(
        _extract_values(spark, data_dir, "boutique", line=first("hits.grape")),
        shops.text_after_heading("line"),
    )


@job
def last_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the legend containing the bottle size from each auction page."""
    return _extract_per_capture(
        spark,
        data_dir,
        "auction",
        bottle_size=shops.PRODUCT_LAYOUTS["auction"].fields["bottle_size"],
    )


@job
def drop_first_char(
    spark: SparkSession, data_dir: str, field: str = "winery"
) -> DataFrame:
    """Drop the first character of an auction attribute value (the space after its label)."""
    values = _extract_values(
        spark, data_dir, "auction", value=_label_expressions("auction")[field]
    )
    return preview_rule(values, T.drop_first_character("value"))


@job
def alcohol_before_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric part of the alcohol content on auction pages."""
    values = _extract_values(
        spark, data_dir, "auction", value=_label_expressions("auction")["alcool"]
    )
    return preview_rule(values, shops.alcohol_before_percent("value"))


@job
def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per bottle from each auction lot's price and quantity."""
    lots = _extract_values(
        spark,
        data_dir,
        "auction",
        price=first("hits.price"),
        quantity=_label_expressions("auction")["quantity"],
    )
    return preview_rule(lots, numbers.unit_price("price", "quantity"))


@job
def union_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bottles from all shops into a common schema, tagged by shop, without writing the result."""
    return extract_bottles(_load_product_pages(spark, data_dir)).drop("fetched_at")


@job
def append_rows(spark: SparkSession, data_dir: str, shop: str = "market") -> DataFrame:
    """Load one shop's raw rows into a new scratch table and read them back with their assigned ids."""
    raw_path = f"{resolve_output_dir(spark)}/crawled_bottles"
    return collect_shops(spark, [shop], table_path(data_dir, "product_pages"), raw_path)
