"""Extract bottles from captured product pages and load them into the raw bottle table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import json_text
from cuverie.functions import text as T
from cuverie.functions.arrays import first
from cuverie.functions.sql import (
    evaluate_once,
    to_columns,
    literal_list,
    named,
    stack_rows,
    case_when,
)
from cuverie.operators.extraction import Field, extract, locate, locate_by_layout
from cuverie.operators.groups import semi_join, lookup_join, explode_with_position
from cuverie.operators.json_documents import json_members
from cuverie.plans.listings import wanted_products
from cuverie.registry import job
from cuverie.schemas import (
    BOTTLE_FIELDS,
    RAW_BOTTLES_SCHEMA,
    INSTANT,
    LONG,
    MAX_CHARS,
    TABLE_SCHEMAS,
    record,
)
from cuverie.shops import (
    ATTRIBUTE_LAYOUTS,
    CELLAR_DOCUMENT_LOCATOR,
    CELLAR_FIELDS,
    CELLAR_PRODUCT,
    PRODUCT_LAYOUTS,
)
from cuverie.sinks.loading import ExactlyOnceLoader, set_aside, string_column_names
from cuverie.sinks.tables import publish
from cuverie.sources.captures import deduplicate_captures, usable
from cuverie.sources.tables import load, read_table, table_path
from cuverie.workspace import materialize, resolve_output_dir

SHOPS = tuple(PRODUCT_LAYOUTS)

# Generic fields that apply to any web page; a starting point for a new shop's extraction profile.
ARTICLE_PROFILE = (
    Field("title", "title"),
    Field("heading", "h1", fallback="title"),
    Field("advert", "div.ad"),
    Field("article_text", "article::all"),
    Field("links", "nav a@href", pick=None, absolute=True),
)


def get_shop_fields(shop: str) -> list[str]:
    """Return the fields that can be extracted from a shop's pages, in raw table column order."""
    return [name for name in BOTTLE_FIELDS if name in PRODUCT_LAYOUTS[shop].fields]


def locate_products(captures: DataFrame, shops: Sequence[str] = SHOPS) -> DataFrame:
    """Return the given shops' usable captures with locator matches (``hits``) and label-value pairs (``entries``)."""
    if unknown_shops := [shop for shop in shops if shop not in PRODUCT_LAYOUTS]:
        raise ValueError(
            f"no product layout for {', '.join(unknown_shops)}; known shops: {', '.join(SHOPS)}"
        )
    layouts = {shop: PRODUCT_LAYOUTS[shop] for shop in shops}
    located = locate_by_layout(
        usable(captures, shops),
        "website",
        {shop: layouts[shop].locators for shop in shops},
    )
    entries_expr = case_when(
        "website",
        {
            shop: layout.labels.entries
            for shop, layout in layouts.items()
            if layout.labels
        },
    )
    return located.withColumns(to_columns(entries=entries_expr))


def extract_bottles(captures: DataFrame, shops: Sequence[str] = SHOPS) -> DataFrame:
    """Extract one raw bottle per distinct usable capture of the given shops in one pass. Unmatched fields are null."""

    def build_field_expr(name: str) -> str:
        if name in ("url", "website"):
            return name
        exprs_by_shop = {
            shop: PRODUCT_LAYOUTS[shop].fields[name]
            for shop in shops
            if name in get_shop_fields(shop)
        }
        return case_when("website", exprs_by_shop, "string(NULL)")

    field_exprs = {name: build_field_expr(name) for name in BOTTLE_FIELDS}
    return deduplicate_captures(
        locate_products(captures, shops).select(
            "capture_id", "fetched_at", *named(**field_exprs)
        )
    )


def extract_attribute_pairs(captures: DataFrame) -> DataFrame:
    """Extract trimmed label-value pairs and their page positions from the distinct usable captures."""
    layouts = {shop: layout.locators for shop, layout in ATTRIBUTE_LAYOUTS.items()}
    entries_expr = case_when(
        "website", {shop: layout.entries for shop, layout in ATTRIBUTE_LAYOUTS.items()}
    )
    capture_cols = ("capture_id", "website", "fetched_at")
    pages = deduplicate_captures(
        locate_by_layout(usable(captures, layouts), "website", layouts).select(
            *capture_cols, *named(entries=entries_expr)
        )
    )
    pairs = explode_with_position(pages, "entries", "entry", *capture_cols)
    return pairs.select(
        *capture_cols,
        "position",
        *named(label=T.trim("entry.label"), value=T.trim("entry.value")),
    )


def extract_cellar_documents(captures: DataFrame) -> DataFrame:
    """Extract the JSON ``document`` string from each distinct usable cellar shop capture; null if it has none."""
    located = locate(
        usable(captures, ["cellar"]), {"document": CELLAR_DOCUMENT_LOCATOR}
    )
    return deduplicate_captures(
        located.selectExpr("* EXCEPT (hits)", f"{first('hits.document')} AS document")
    )


def open_raw_table(spark: SparkSession, path: str) -> ExactlyOnceLoader:
    """Return a loader for the raw table: the 21 bottle columns, then the source capture's id and fetch time."""
    return ExactlyOnceLoader(
        spark,
        path,
        record(RAW_BOTTLES_SCHEMA, capture_id=LONG, fetched_at=INSTANT),
        "capture_id",
        stage="collection",
    )


def store_bottles(
    raw: ExactlyOnceLoader, bottles: DataFrame, captures: DataFrame | None = None
) -> None:
    """Append bottles, replacing apostrophes with spaces. Pass their source ``captures`` to avoid extracting twice."""
    sanitize_exprs = {
        name: T.quotes_to_spaces(name) for name in string_column_names(bottles)
    }
    raw.load(
        bottles,
        (bottles if captures is None else captures).select("capture_id"),
        stored_as=sanitize_exprs,
    )


def load_captures(
    raw: ExactlyOnceLoader, captures: DataFrame, shops: Sequence[str] = SHOPS
) -> None:
    """Load the shops' captures into the raw table, skipping already stored or quarantined ones before parsing."""
    pending = raw.pending(captures)
    store_bottles(raw, extract_bottles(pending, shops), pending)


def collect_shops(
    spark: SparkSession, shops: Sequence[str], pages_path: str, raw_path: str
) -> DataFrame:
    """Load the given shops' new captures into the raw table, and return the whole table.

    The table is created if it does not exist. A plain Parquet directory with the 21 columns is appended to in place:
    existing rows are unchanged and have a null ``capture_id``, and new ids start above the existing maximum.
    """
    raw = open_raw_table(spark, raw_path)
    load_captures(
        raw,
        read_table(spark, pages_path, TABLE_SCHEMAS["product_pages"], spread=True),
        shops,
    )
    return raw.table.read()


def with_origins(raw: DataFrame) -> DataFrame:
    """Select each row's ``origin`` ('capture' or 'existing') and ``origin_id``, followed by the 21 raw columns."""
    origin_cols = named(
        origin="nvl2(capture_id, 'capture', 'existing')",
        origin_id="coalesce(capture_id, id)",
    )
    return raw.select(*origin_cols, *RAW_BOTTLES_SCHEMA.names)


def collect_linked(
    spark: SparkSession,
    shops: Sequence[str],
    listings_path: str,
    pages_path: str,
    raw_path: str,
) -> DataFrame:
    """Load the products linked from the shops' reachable listing pages, and return the whole raw table.

    New, linked captures are identified without carrying their HTML through the joins, and only those are parsed.
    Linked products without a usable capture are written to ``<raw_path>_uncaptured`` for the next fetch.
    """
    listings = read_table(
        spark, listings_path, TABLE_SCHEMAS["listing_pages"], spread=True
    )
    captures = usable(
        read_table(spark, pages_path, TABLE_SCHEMAS["product_pages"]), shops
    )
    raw = open_raw_table(spark, raw_path)
    join_keys = ["website", "url"]
    linked_products = wanted_products(
        listings.where(f"website IN ({literal_list(shops)})")
    )
    product_captures = materialize(
        lookup_join(
            linked_products, captures.select("capture_id", *join_keys), join_keys
        )
    )
    publish(
        product_captures.where("capture_id IS NULL").select(*join_keys),
        f"{raw_path}_uncaptured",
    )
    pending = raw.pending(product_captures.where("capture_id IS NOT NULL"))
    pages = semi_join(
        read_table(spark, pages_path, TABLE_SCHEMAS["product_pages"], spread=True),
        pending,
        ["capture_id"],
    )
    store_bottles(raw, extract_bottles(pages, shops), pending)
    return raw.table.read()


def _open_output_raw_table(
    spark: SparkSession, output_dir: str | None
) -> ExactlyOnceLoader:
    return open_raw_table(
        spark, table_path(resolve_output_dir(spark, output_dir), "crawled_bottles")
    )


def _collect_shop(
    spark: SparkSession, shop: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Extract and return all of the shop's bottles, storing only those not yet in the raw table."""
    raw = _open_output_raw_table(spark, output_dir)
    bottles = materialize(
        extract_bottles(load(spark, data_dir, "product_pages", spread=True), [shop])
    )
    store_bottles(raw, raw.pending(bottles))
    return bottles.selectExpr("capture_id", *get_shop_fields(shop), "url", "website")


@job
def collect_market_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the market shop's product pages into the raw table."""
    return _collect_shop(spark, "market", data_dir, output_dir)


@job
def collect_merchant_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the merchant shop's product pages into the raw table."""
    return _collect_shop(spark, "merchant", data_dir, output_dir)


@job
def collect_boutique_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the boutique shop's product pages into the raw table."""
    return _collect_shop(spark, "boutique", data_dir, output_dir)


@job
def collect_auction_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the auction shop's lots into the raw table, each with its price per bottle."""
    return _collect_shop(spark, "auction", data_dir, output_dir).withColumns(
        to_columns(price="double(price)")
    )


@job
def collect_all_shops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Traverse all shops' listings from their start pages and load the linked products into one raw table.

    Returns the table as stored: rows with overlong values are excluded and apostrophes are replaced with spaces.
    """
    raw_path = table_path(resolve_output_dir(spark, output_dir), "crawled_bottles")
    input_paths = (
        table_path(data_dir, name) for name in ("listing_pages", "product_pages")
    )
    return collect_linked(spark, SHOPS, *input_paths, raw_path).selectExpr(
        "capture_id", *RAW_BOTTLES_SCHEMA.names
    )


@job
def overlong_value_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all shops' captures, and return each value in the quarantined rows that exceeds the length limit."""
    raw = _open_output_raw_table(spark, output_dir)
    load_captures(raw, load(spark, data_dir, "product_pages", spread=True))
    rejected = raw.quarantine.read().where(f"website IN ({literal_list(SHOPS)})")
    unpivot_expr = stack_rows({name: name for name in BOTTLE_FIELDS}, "field", "value")
    return (
        rejected.selectExpr("capture_id", "website", "url", unpivot_expr)
        .selectExpr(
            "capture_id", "field", "website", "url", "length(value) AS chars", "value"
        )
        .where(f"chars > {MAX_CHARS}")
    )


@job
def collect_cellar_product_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the members of the JSON embedded in each cellar shop page, quarantining pages without valid JSON."""
    documents = extract_cellar_documents(
        load(spark, data_dir, "product_pages", spread=True)
    )
    parsed = materialize(documents.withColumn("members", json_members("document")))
    reason_expr = "nvl2(document, 'malformed', 'missing') AS reason"
    invalid = parsed.where("members IS NULL").selectExpr(
        "capture_id", "url", "document", reason_expr
    )
    set_aside(
        invalid,
        f"{resolve_output_dir(spark, output_dir)}/cellar_documents_quarantine",
        "capture_id",
    )
    return parsed.selectExpr("capture_id", "url", "inline(members)")


@job
def collect_cellar_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the cellar shop's products into the raw table from the JSON embedded in their pages.

    Pages whose JSON is missing, is malformed or identifies no product go to ``cellar_products_quarantine``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    documents = extract_cellar_documents(
        load(spark, data_dir, "product_pages", spread=True)
    )
    product_expr = (
        f"CASE WHEN {json_text.is_object('document')} THEN {CELLAR_PRODUCT} END"
    )
    reason_expr = """CASE WHEN document IS NULL THEN 'missing' WHEN product IS NULL THEN 'malformed'
        WHEN product.id_product IS NULL AND product.name IS NULL THEN 'no product' END"""
    parsed = materialize(
        documents.selectExpr("*", evaluate_once(product_expr, "product")).withColumns(
            to_columns(reason=reason_expr)
        )
    )
    invalid = parsed.where("reason IS NOT NULL").select(
        "capture_id", "url", "document", "reason"
    )
    set_aside(invalid, f"{output_root}/cellar_products_quarantine", "capture_id")
    bottles = parsed.where("reason IS NULL").select(
        "capture_id", "fetched_at", *named(**CELLAR_FIELDS), "url", "website"
    )
    raw = _open_output_raw_table(spark, output_root)
    store_bottles(raw, raw.pending(bottles))
    return bottles.drop("fetched_at")


@job
def product_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all label-value pairs on the product pages in long format, including those not mapped to a field.

    An unpaired label or value keeps its position, with null for the missing part.
    """
    pairs = extract_attribute_pairs(load(spark, data_dir, "product_pages", spread=True))
    return pairs.select("capture_id", "position", "website", "label", "value")


@job
def extract_with_profile(
    spark: SparkSession, data_dir: str, profile: Sequence[Field] = ARTICLE_PROFILE
) -> DataFrame:
    """Apply an extraction profile to arbitrary web pages, for example to test locators for a new shop."""
    pages = load(spark, data_dir, "pages", spread=True)
    return extract(pages, profile).select("page_id", *(field.name for field in profile))
