"""Entity resolution for wines and wineries across shops with no shared ids or naming conventions."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import numbers as N
from cuverie.functions import text as T
from cuverie.functions.sql import evaluate_once, to_columns, named, stack_rows
from cuverie.operators.groups import lookup_join
from cuverie.operators.ordered import compute_median_bounds
from cuverie.operators.similar_pairs import similar_pairs
from cuverie.plans.offers import get_current_offers
from cuverie.registry import job
from cuverie.sinks.tables import publish
from cuverie.sources.ratings_api import get_latest_matches
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

WINE_KEY = ("winery_key", "name_key", "vintage_year")
KEY_SOURCE_FIELDS = ("winery", "name", "ranking", "vintage")
VOTED_FIELDS = ("country", "appellation", "color", "alcool")
HAS_WINE_KEY = "winery_key <> '' AND name_key <> '' AND vintage_year IS NOT NULL"

# Bottle volume (defaulting to a standard 0.75 L when unknown) and price per litre.
LITRES = f"coalesce({N.litres('bottle_size')}, 0.75D)"
UNIT_PRICE = f"{N.price_eur('price')} / {LITRES}"


def tokenize_name(name: str) -> str:
    """Build a SQL expression that splits a name into tokens, ignoring text in parentheses."""
    return T.words(T.regex_replace(name, r"\([^)]*\)", " "))


def with_wine_keys(df: DataFrame) -> DataFrame:
    """Add the ``WINE_KEY`` columns, derived from ``KEY_SOURCE_FIELDS``.

    Only some shops repeat the winery, ranking and vintage in the name, so ``name_key`` excludes those tokens.
    """
    tokenized = df.withColumns(
        to_columns(
            _winery=T.words("coalesce(winery, '')"),
            _name=tokenize_name("name"),
            _others=T.words("concat_ws(' ', ranking, vintage)"),
        )
    )
    name_tokens = "filter(_name, word -> NOT (array_contains(_winery, word) OR array_contains(_others, word)))"
    key_exprs = (
        "array_join(_winery, ' ')",
        f"array_join({name_tokens}, ' ')",
        N.year("vintage"),
    )
    key_struct = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for expr, name in zip(key_exprs, WINE_KEY))
        + ")"
    )
    keyed = tokenized.selectExpr("*", evaluate_once(key_struct, "_wine"))
    return keyed.selectExpr("* EXCEPT (_winery, _name, _others, _wine)", "_wine.*")


def get_keyed_offers(bottles: DataFrame, *fields: str) -> DataFrame:
    """Return current offers that have a complete wine key, including the requested ``fields``."""
    offers = with_wine_keys(get_current_offers(bottles, *KEY_SOURCE_FIELDS, *fields))
    return offers.where(HAS_WINE_KEY).selectExpr("id", "website", *WINE_KEY, *fields)


def get_most_rated_vintages(responses: DataFrame) -> DataFrame:
    """Return the candidate count and the most rated vintage for each wine key in the rating service's responses."""
    vintages = get_latest_matches(
        responses,
        winery=T.present("vintage.wine.winery.name"),
        name=T.present("vintage.wine.name"),
        ranking="''",
        vintage=T.present("vintage.year"),
        rating="nullif(vintage.statistics.ratings_average, 0D)",
        ratings_count="vintage.statistics.ratings_count",
    )
    most_rated = (
        "max_by((vintage_id, rating, ratings_count), (ratings_count, ~vintage_id))"
    )
    return (
        with_wine_keys(vintages)
        .groupBy(*WINE_KEY)
        .agg(*named(candidates="count(*)", chosen=most_rated))
    )


def join_offer_ratings(
    bottles: DataFrame, responses: DataFrame, *fields: str
) -> DataFrame:
    """Left join offers to the most rated vintage on ``WINE_KEY``, including the requested ``fields``."""
    joined = lookup_join(
        get_keyed_offers(bottles, *fields), get_most_rated_vintages(responses), WINE_KEY
    )
    return joined.selectExpr(
        "id", "coalesce(candidates, 0) AS candidates", "chosen.*", *fields
    )


def build_golden_records(offers: DataFrame) -> DataFrame:
    """Merge keyed offers into one golden record per wine, using the most frequent value of each of ``VOTED_FIELDS``."""
    attribute_exprs = {
        name: f"lower({name})" for name in ("country", "appellation", "color")
    }
    attribute_exprs["alcohol_percent"] = f"string({N.alcohol_percent('alcool')})"
    value_counts = (
        offers.selectExpr(
            "id",
            *WINE_KEY,
            stack_rows({"website": "website", **attribute_exprs}, "attribute", "value"),
        )
        .where("value IS NOT NULL")
        .groupBy(*WINE_KEY, "attribute", "value")
        .agg(*named(votes="count(*)", first_id="min(id)", last_id="max(id)"))
    )
    records = value_counts.groupBy(*WINE_KEY).agg(
        *named(
            wine_id="min(first_id)",
            offers="sum(votes) FILTER (WHERE attribute = 'website')",
            websites="array_sort(collect_list(value) FILTER (WHERE attribute = 'website'))",
            **{
                name: f"max_by(value, (votes, last_id)) FILTER (WHERE attribute = '{name}')"
                for name in attribute_exprs
            },
            conflicts=" + ".join(
                f"int(count_if(attribute = '{name}') > 1)" for name in attribute_exprs
            ),
        )
    )
    typed_records = records.withColumns(
        to_columns(alcohol_percent="double(alcohol_percent)")
    )
    return typed_records.selectExpr("wine_id", "* EXCEPT (wine_id)")


@job
def match_offers_across_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer a ``wine_id`` and count the shops that sell that wine.

    Offers are matched on normalized winery, name and vintage; ``wine_id`` is the smallest offer id in the group.
    Offers with an incomplete key are handled by ``learn_offer_matches``.
    """
    offers = materialize(get_keyed_offers(load(spark, data_dir, "crawled_bottles")))
    wines = offers.groupBy(*WINE_KEY).agg(
        *named(wine_id="min(id)", shops="int(count(DISTINCT website))")
    )
    return lookup_join(offers, wines, WINE_KEY)


@job
def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-per-litre range and the cheapest offer for each wine priced in multiple shops.

    ``spread`` is the ratio of the highest price to the lowest. Prices within 1e-6 euros are treated as equal, with
    ties broken by the smallest offer id.
    """
    keyed = get_keyed_offers(
        load(spark, data_dir, "crawled_bottles"), "price", "bottle_size"
    )
    offers = materialize(
        keyed.select("id", "website", *WINE_KEY, *named(unit_price=UNIT_PRICE))
    )
    aggregations = {
        "wine_id": "min(id)",
        "offers": "count(unit_price)",
        "shops": "int(count(DISTINCT if(unit_price IS NULL, NULL, website)))",
        "lowest": "min(unit_price)",
        "highest": "max(unit_price)",
    }
    wines = offers.groupBy(*WINE_KEY).agg(*named(**aggregations)).where("shops > 1")
    return (
        lookup_join(offers, wines, WINE_KEY, "inner")
        .where("unit_price - lowest <= 1e-6")
        .groupBy(*aggregations, *named(spread="try_divide(highest, lowest)"))
        .agg(*named(cheapest_id="min(id)", cheapest_website="min_by(website, id)"))
    )


@job
def golden_wine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one golden record per wine with each attribute's most frequent value, breaking ties by latest offer.

    ``conflicts`` counts the attributes that have more than one distinct value across the offers.
    """
    offers = get_keyed_offers(load(spark, data_dir, "crawled_bottles"), *VOTED_FIELDS)
    return publish(
        build_golden_records(offers), f"{resolve_output_dir(spark, output_dir)}/wines"
    )


@job
def link_offers_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to the rating service's most rated vintage with the same wine key.

    ``candidates`` is the number of matching vintages. Unmatched offers are kept with a null rating.
    """
    responses = load(spark, data_dir, "explore_responses", spread=True)
    return join_offer_ratings(load(spark, data_dir, "crawled_bottles"), responses)


@job
def winery_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw rows by winery: most common spelling, product and shop counts, vintage range, exact median price.

    Grouping is case-insensitive but accent-sensitive; use ``approx_similar_wineries`` for fuzzy matches.
    """
    bottles = load(spark, data_dir, "crawled_bottles").select(
        *named(
            **{name: T.present(name) for name in ("winery", "url", "website")},
            year=N.year(T.trim("vintage")),
            price=N.price_eur("price"),
        )
    )
    bottles = bottles.where("winery IS NOT NULL").withColumns(
        to_columns(winery_key="lower(winery)")
    )
    spellings = bottles.groupBy("winery_key", "winery").agg(
        *named(n="count(*)", oldest="min(year)", youngest="max(year)")
    )
    aggregations = named(
        usual_name="min_by(winery, (-n, winery))",
        sightings="sum(n)",
        oldest="min(oldest)",
        youngest="max(youngest)",
    )
    profiles = spellings.groupBy("winery_key").agg(*aggregations)
    counts = bottles.groupBy("winery_key").agg(
        *named(products="count(DISTINCT url)", shops="int(count(DISTINCT website))")
    )
    joined = profiles.join(counts, "winery_key").join(
        compute_median_bounds(bottles, ["winery_key"], "price"), "winery_key", "left"
    )
    return joined.selectExpr(
        "winery_key",
        "usual_name",
        "sightings",
        "products",
        "shops",
        "oldest",
        "youngest",
        "(lower_middle + upper_middle) / 2 AS median_price",
    )


@job
def approx_similar_wineries(
    spark: SparkSession, data_dir: str, threshold: int = 95
) -> DataFrame:
    """Find pairs of winery names that are likely misspellings of each other.

    Names are normalized first. Every pair with a similarity score of at least ``threshold`` is returned.
    """
    spellings = load(spark, data_dir, "crawled_bottles").select("winery").distinct()
    names = spellings.selectExpr(evaluate_once(T.fold(T.present("winery")), "text"))
    return similar_pairs(names.where("text <> ''").distinct(), threshold).toDF(
        "name_a", "name_b", "score"
    )
