"""Derive each product's current record, price history and identity from repeated observations."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import numbers as N
from cuverie.functions import text as T
from cuverie.functions.sql import to_columns, named
from cuverie.operators.graphs import with_component
from cuverie.operators.groups import group_by_hashed_keys, lookup_join
from cuverie.operators.ordered import (
    assign_slices,
    build_key_range_filters,
    with_running_aggregates,
)
from cuverie.plans.offers import HAS_OFFER_KEY, OFFER_KEY
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS, LONG, TEXT, record
from cuverie.sinks.loading import set_aside
from cuverie.sinks.tables import KeyedTable, anti_join_on_key, publish
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

_DETAIL_FIELDS = tuple(name for name in BOTTLE_FIELDS if name not in OFFER_KEY)
_OBSERVATION_COLUMNS = ("first_id", "last_id", "sightings")

# Each detail field is stored with its source raw id, so that batches can be merged in any order.
CATALOGUE_SCHEMA = record(
    **dict.fromkeys([*OFFER_KEY, *_DETAIL_FIELDS], TEXT),
    **dict.fromkeys(
        [*_OBSERVATION_COLUMNS, *(f"{name}_source" for name in _DETAIL_FIELDS)], LONG
    ),
)


def _to_catalogue_records(bottles: DataFrame) -> DataFrame:
    """Convert each raw row to a catalogue record representing a single observation."""
    # Normalizing the detail fields as one array keeps the generated code small enough for the JVM to compile.
    normalized = bottles.withColumns(
        to_columns(
            details=f"transform(array({', '.join(_DETAIL_FIELDS)}), raw -> {T.present('raw')})"
        )
    )
    value_exprs = {
        name: f"details[{index}]" for index, name in enumerate(_DETAIL_FIELDS)
    }
    source_exprs = {
        f"{name}_source": f"nvl2({value}, id, NULL)"
        for name, value in value_exprs.items()
    }
    return normalized.select(
        *OFFER_KEY,
        *named(
            first_id="id", last_id="id", sightings="1L", **value_exprs, **source_exprs
        ),
    )


class OfferCatalogue(KeyedTable):
    """Merge-on-read table with one record per offer, holding the latest non-null value of each detail field.

    Merging is order-independent, so each load writes only its own per-offer aggregates and never reads the catalogue.
    These are merged with earlier records on read, and permanently during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, max_loads: int = 16):
        super().__init__(spark, path, CATALOGUE_SCHEMA, OFFER_KEY, max_loads)

    def combined(self, versions: DataFrame) -> DataFrame:
        value_exprs = {
            name: f"max_by({name}, {name}_source)" for name in _DETAIL_FIELDS
        }
        source_exprs = {
            f"{name}_source": f"max({name}_source)" for name in _DETAIL_FIELDS
        }
        observation_exprs = {
            "first_id": "min(first_id)",
            "last_id": "max(last_id)",
            "sightings": "sum(sightings)",
        }
        return (
            group_by_hashed_keys(versions, OFFER_KEY)
            .agg(*named(**observation_exprs, **value_exprs, **source_exprs))
            .drop("_hash")
        )


def merge_into_catalogue(catalogue: OfferCatalogue, bottles: DataFrame) -> None:
    """Upsert a batch of raw rows into the catalogue, skipping ids that have already been merged."""
    if catalogue.exists():
        bottles = anti_join_on_key(
            bottles, catalogue.attached("raw_ids", record(id=LONG)), "id"
        )
        if bottles.isEmpty():
            return
    set_aside(
        bottles.where(f"NOT ({HAS_OFFER_KEY})"),
        f"{catalogue.folder.path}_quarantine",
        "id",
    )
    catalogue.upsert(
        catalogue.combined(_to_catalogue_records(bottles.where(HAS_OFFER_KEY))),
        raw_ids=bottles.select("id"),
    )


def build_price_periods(bottles: DataFrame) -> DataFrame:
    """Return one row per run of consecutive observations of an offer at the same valid price."""
    prices = bottles.where(HAS_OFFER_KEY).select(
        *OFFER_KEY, "id", *named(price=N.price_eur("price"))
    )
    observations = with_running_aggregates(
        assign_slices(prices, OFFER_KEY, "id").where("price IS NOT NULL"),
        OFFER_KEY,
        "id",
        before={"previous": ("max", "struct(id, price)")},
        after={"remaining": ("sum", "1")},
    )
    price_changes = observations.where("price IS DISTINCT FROM previous.price")
    periods = with_running_aggregates(
        materialize(price_changes),
        OFFER_KEY,
        "id",
        before={"earlier_periods": ("sum", "1")},
        after={"next": ("min", "struct(id, remaining)")},
    )
    return periods.select(
        *OFFER_KEY,
        *named(
            period_no="int(earlier_periods + 1)",
            price="price",
            previous_price="previous.price",
            from_id="id",
            until_id="next.id",
            sightings="remaining - coalesce(next.remaining, -1)",
        ),
    )


@job
def upsert_offer_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the raw rows in batches into one record per shop and URL, keeping each field's latest value.

    A missing value never overwrites an earlier one. Batches may arrive out of order or be replayed, and rows without a
    shop or URL go to ``offer_catalogue_quarantine``.
    """
    catalogue = OfferCatalogue(
        spark, f"{resolve_output_dir(spark, output_dir)}/offer_catalogue"
    )
    bottles = load(spark, data_dir, "crawled_bottles")
    for range_filter in build_key_range_filters(bottles, "id", loads):
        merge_into_catalogue(catalogue, bottles.where(range_filter))
    return catalogue.read().selectExpr(
        *OFFER_KEY, *_DETAIL_FIELDS, *_OBSERVATION_COLUMNS
    )


@job
def offer_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each offer's price periods, including the previous price for each period.

    A period spans raw ids from ``from_id`` up to but excluding ``until_id``, which is null for the current period.
    Observations without a valid price are not counted and do not end a period.
    """
    periods = build_price_periods(load(spark, data_dir, "crawled_bottles"))
    return publish(periods, f"{resolve_output_dir(spark, output_dir)}/price_history")


@job
def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one product id to each connected component of raw rows linked by a shared URL or ``website_id``.

    Shops relist products under a new URL or a new id, but rarely both at once. ``product_id`` is the product's oldest
    raw id; rows from different shops are never linked.
    """

    def build_scoped_key(field: str) -> str:
        return f"concat('{field}:', length(website), ':', website, {field})"

    bottles = load(spark, data_dir, "crawled_bottles")
    df = bottles.select(
        "id",
        *named(**{name: T.present(name) for name in ("website", "url", "website_id")}),
    )
    # All rows with the same URL share one node, so recrawling a product doesn't grow the graph.
    node_expr = f"coalesce({build_scoped_key('url')}, {build_scoped_key('website_id')}, concat('row:', id))"
    df = df.select(
        "id",
        *named(
            node=node_expr,
            shop_id=build_scoped_key("website_id"),
            is_url="url IS NOT NULL",
        ),
    )
    node_shop_ids = materialize(
        df.groupBy("node", "is_url", "shop_id").agg(
            *named(first_id="min(id)", visits="count(*)")
        )
    )
    # Linking each node to the smallest node with the same shop_id connects them without generating all pairs.
    hubs = (
        node_shop_ids.where("shop_id IS NOT NULL")
        .groupBy("shop_id")
        .agg(*named(b="min(node)", nodes="count(*)"))
    )
    edges = lookup_join(
        node_shop_ids.withColumnRenamed("node", "a"),
        hubs.where("nodes > 1"),
        ["shop_id"],
        "inner",
    )
    nodes = node_shop_ids.groupBy("node", "is_url").agg(
        *named(first_id="min(first_id)", visits="sum(visits)")
    )
    nodes = with_component(nodes, "node", edges)
    products = nodes.groupBy("component").agg(
        *named(
            product_id="min(first_id)", sightings="sum(visits)", urls="count_if(is_url)"
        )
    )
    node_products = lookup_join(
        nodes.select("node", "component"), products, ["component"]
    )
    return lookup_join(df, node_products, ["node"]).select(
        "id", "product_id", "sightings", "urls"
    )
