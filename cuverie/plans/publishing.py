"""Publish the catalogue as named SQL tables, deriving wines and offers from the raw rows and the vocabulary."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from cuverie.functions.numbers import price_eur
from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import lookup_join
from cuverie.operators.ordered import build_key_range_filters
from cuverie.plans.blends import resolve_blends
from cuverie.plans.offers import get_current_offers
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.plans.wines import (
    HAS_WINE_KEY,
    LITRES,
    KEY_SOURCE_FIELDS,
    UNIT_PRICE,
    VOTED_FIELDS,
    WINE_KEY,
    build_golden_records,
    get_most_rated_vintages,
    with_wine_keys,
)
from cuverie.registry import job
from cuverie.schemas import (
    RAW_BOTTLES_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    VOCABULARY_SCHEMA,
    record,
    texts,
)
from cuverie.sinks.named_tables import NamedTable, create_database
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

WINES_SCHEMA = record(
    record(wine_id=LONG, winery_key=TEXT, name_key=TEXT, vintage_year=INT),
    texts("country appellation color"),
    record(
        offers=LONG,
        blend_id=LONG,
        grapes=ArrayType(TEXT),
        vintage_id=LONG,
        rating=DOUBLE,
        lowest_per_litre=DOUBLE,
    ),
)
OFFERS_SCHEMA = record(
    wine_id=LONG,
    id=LONG,
    website=TEXT,
    url=TEXT,
    price=DOUBLE,
    litres=DOUBLE,
    price_per_litre=DOUBLE,
)


@dataclass(frozen=True)
class TableNames:
    raw: str = "crawled_bottles"
    vocabulary: str = "business_grape"
    wines: str = "wines"
    offers: str = "offers"


class WineDatabase:
    """A database with the four catalogue tables, all created if missing. ``location`` is the path for a new database.

    ``wines`` and ``offers`` are bucketed identically by ``wine_id``, so joining them requires no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        names: TableNames = TableNames(),
        location: str | None = None,
        buckets: int | None = None,
    ):
        if len({name.lower() for name in vars(names).values()}) < len(vars(names)):
            raise ValueError("each table needs a name of its own")
        create_database(spark, database, location)
        self.raw = NamedTable(
            spark, database, names.raw, RAW_BOTTLES_SCHEMA, "id", buckets
        )
        self.vocabulary = NamedTable(
            spark, database, names.vocabulary, VOCABULARY_SCHEMA
        )
        self.wines = NamedTable(
            spark, database, names.wines, WINES_SCHEMA, "wine_id", buckets
        )
        self.offers = NamedTable(
            spark, database, names.offers, OFFERS_SCHEMA, "wine_id", buckets
        )

    def publish(self, responses: DataFrame) -> DataFrame:
        """Rebuild the wines and offers tables from the raw table, vocabulary and search responses. Return the wines.

        A wine's attributes are the most frequent values among its offers. Its grapes come from the latest offer with a
        resolved blend, and its rating from the vintage with the same keys and the most ratings. Wines missing any of
        these are retained.
        """
        fields = (*VOTED_FIELDS, "price", "bottle_size", "grape")
        offers = with_wine_keys(
            get_current_offers(self.raw.read(), *KEY_SOURCE_FIELDS, *fields)
        ).where(HAS_WINE_KEY)
        measures = to_columns(
            price=price_eur("price"), litres=LITRES, price_per_litre=UNIT_PRICE
        )
        offers = materialize(
            offers.withColumns(measures).drop(*KEY_SOURCE_FIELDS, "bottle_size")
        )

        blends = resolve_blends(
            offers, build_grape_matcher(self.vocabulary.read()), *WINE_KEY
        ).where("size(grapes) > 0")
        blends = blends.groupBy(*WINE_KEY).agg(
            *named(blend_id="max(id)", grapes="max_by(array_sort(grapes.grape), id)")
        )
        prices = offers.groupBy(*WINE_KEY).agg(
            *named(lowest_per_litre="min(price_per_litre)")
        )
        wines = build_golden_records(offers)
        for enrichment in (
            prices,
            blends,
            get_most_rated_vintages(responses).select(*WINE_KEY, "chosen.*"),
        ):
            wines = wines.join(enrichment, list(WINE_KEY), "left")
        wines = materialize(
            wines.withColumns(to_columns(grapes="coalesce(grapes, array())")).select(
                WINES_SCHEMA.names
            )
        )

        self.offers.replace(
            lookup_join(offers, wines.select("wine_id", *WINE_KEY), WINE_KEY).select(
                OFFERS_SCHEMA.names
            )
        )
        self.wines.replace(wines)
        return self.wines.read()


@job
def publish_wine_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Load the raw rows and the vocabulary into named tables, and publish the wines with grapes, rating and price.

    The last batch is loaded twice to simulate a retry. If ``database`` is omitted, a unique name is generated.
    """
    location = f"{resolve_output_dir(spark, output_dir)}/{database or 'cuverie'}.db"
    tables = WineDatabase(
        spark, database or f"cuverie_{uuid.uuid4().hex}", location=location
    )
    raw = load(spark, data_dir, "crawled_bottles")
    range_filters = build_key_range_filters(raw, "id", loads)
    for range_filter in [*range_filters, range_filters[-1]]:
        tables.raw.append_new(raw.where(range_filter))
    tables.vocabulary.replace(load(spark, data_dir, "business_grape"))
    return tables.publish(load(spark, data_dir, "explore_responses", spread=True))
