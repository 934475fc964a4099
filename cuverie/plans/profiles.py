"""Config-driven extraction for shops without built-in support, using a profile of page locators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.markup import Locator
from cuverie.functions.sql import literal, named
from cuverie.operators.extraction import Field, extract
from cuverie.operators.groups import semi_join, lookup_join
from cuverie.plans.collection import open_raw_table, store_bottles
from cuverie.plans.listings import walked_listings
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS
from cuverie.shops import LISTING_LAYOUTS, ListingLayout, following_page, build_page_url
from cuverie.sources.captures import deduplicate_captures, usable
from cuverie.sources.tables import load, table_path
from cuverie.workspace import materialize, resolve_output_dir

CURIO_PROFILE = {
    "website": "curio",
    "product_links": LISTING_LAYOUTS["curio"].links,
    "pager": LISTING_LAYOUTS["curio"].pager,
    "last_page": "ul.pagination>li:last-child>a@href",
    "fields": [
        {"name": "name", "locator": "h1"},
        {"name": "price", "locator": "body>p"},
    ],
}

_LOCATED_FIELDS = [name for name in BOTTLE_FIELDS if name not in ("url", "website")]


@dataclass(frozen=True)
class ShopProfile:
    """Locator configuration for one shop, validated on construction.

    ``pager`` locates the URL of the next listing page. If it locates the current page number instead, set
    ``page_parameter`` to the pagination query parameter. ``link_prefix`` is prepended to each product link.
    ``last_page`` optionally locates the URL of a section's last page, which must end in ``=`` and the page number.
    ``fields`` defines the raw table columns to extract.
    """

    website: str
    product_links: str
    pager: str
    fields: Sequence[Field]
    page_parameter: str | None = None
    link_prefix: str = ""
    last_page: str | None = None

    def __post_init__(self):
        names = [field.name for field in self.fields]
        if unknown := [str(name) for name in names if name not in _LOCATED_FIELDS]:
            raise ValueError(
                f"unknown fields {', '.join(unknown)}; a profile can fill {', '.join(_LOCATED_FIELDS)}"
            )
        if not names or len(set(names)) < len(names):
            raise ValueError(
                "a profile needs at least one field, and each field only once"
            )
        if not all(isinstance(field.pick, int) and field.pick for field in self.fields):
            raise ValueError("a field picks one hit, counted from 1 or from -1")
        field_locators = [
            locator for field in self.fields for locator, _ in field.attempts
        ]
        for locator in [
            self.product_links,
            self.pager,
            *field_locators,
            *filter(None, [self.last_page]),
        ]:
            Locator(locator)

    @classmethod
    def from_data(cls, config: Mapping) -> "ShopProfile":
        """Build a profile from a mapping, such as parsed JSON, with one nested mapping per field."""
        try:
            return cls(
                **{
                    **config,
                    "fields": [
                        Field(**field_config)
                        for field_config in config.get("fields", [])
                    ],
                }
            )
        except TypeError as exc:
            raise ValueError(f"not a shop profile: {exc}") from None

    @property
    def listing_layout(self) -> ListingLayout:
        next_url = (
            build_page_url(self.page_parameter, following_page("pager"))
            if self.page_parameter
            else "pager"
        )
        return ListingLayout(
            self.product_links,
            self.pager,
            next_url,
            self.link_prefix,
            last_page=self.last_page,
        )


def collect_by_profile(
    profile: ShopProfile, listings: DataFrame, captures: DataFrame, raw_path: str
) -> DataFrame:
    """Traverse the shop's listings and append the linked products to the raw table, loading each capture once.

    Only new, linked pages are parsed, and values are trimmed. Returns the shop's rows from the table, each with the
    maximum ``last_page`` among the listings that link to it.
    """
    shop_filter = f"website = {literal(profile.website)}"
    raw = open_raw_table(captures.sparkSession, raw_path)
    visited_listings = walked_listings(
        listings.where(shop_filter), {profile.website: profile.listing_layout}
    )
    links = visited_listings.selectExpr("explode(product_urls) AS url", "last_page")
    product_urls = links.groupBy("url").agg(*named(last_page="max(last_page)"))
    captures = usable(captures, [profile.website])
    linked_captures = materialize(
        lookup_join(
            captures.select("capture_id", "url"), product_urls, ["url"], "inner"
        )
        .drop("url")
        .distinct()
    )

    pending = raw.pending(linked_captures)
    extracted = extract(semi_join(captures, pending, ["capture_id"]), profile.fields)
    values = named(**{field.name: T.trim(field.name) for field in profile.fields})
    store_bottles(
        raw,
        deduplicate_captures(
            extracted.select("capture_id", "fetched_at", *values, "url", "website")
        ),
        pending,
    )
    return (
        raw.table.read().where(shop_filter).join(linked_captures, "capture_id", "left")
    )


@job
def collect_shop_by_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profile: Mapping = CURIO_PROFILE,
) -> DataFrame:
    """Load a shop into the raw table using only its profile. Defaults to the curio shop."""
    shop_profile = ShopProfile.from_data(profile)
    raw_path = table_path(resolve_output_dir(spark, output_dir), "crawled_bottles")
    pages = (load(spark, data_dir, name) for name in ("listing_pages", "product_pages"))
    field_names = [field.name for field in shop_profile.fields]
    stored = collect_by_profile(shop_profile, *pages, raw_path)
    return stored.select(
        "capture_id", "id", *field_names, "url", "website", "last_page"
    )
