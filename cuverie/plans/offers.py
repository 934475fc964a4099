"""Measures, imputation, outliers and rollups for offers. An offer is what a shop currently sells at one URL."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import numbers as N
from cuverie.functions import text as T
from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import latest_per_group, lookup_join, lookup_join_non_null
from cuverie.operators.ordered import compute_median_bounds
from cuverie.registry import job
from cuverie.sources.tables import load
from cuverie.workspace import materialize

OFFER_KEY = ("website", "url")
HAS_OFFER_KEY = "website IS NOT NULL AND url IS NOT NULL"

_YEAR_PATTERN = "19[0-9]{2}|20[0-9]{2}|2100"


def get_current_offers(bottles: DataFrame, *fields: str) -> DataFrame:
    """Return the latest raw row per shop and URL, with the given fields trimmed and missing values set to null."""
    latest = latest_per_group(
        bottles.where(HAS_OFFER_KEY).selectExpr("id", *OFFER_KEY, *fields),
        OFFER_KEY,
        ["id"],
    )
    return latest.select(
        "id", *OFFER_KEY, *named(**{name: T.present(name) for name in fields})
    )


@job
def typed_bottle_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's price, size, alcohol content and vintage as numbers, and compute its price per litre.

    Unparseable text such as ``Sur demande`` or ``NM`` becomes null, as does a price or size of 0.
    """
    measures = named(
        price_eur=N.price_eur("price"),
        litres=N.litres("bottle_size"),
        alcohol_percent=N.alcohol_percent("alcool"),
        vintage_year=N.year(T.without("vintage", T.WHITE_SPACE)),
    )
    typed = load(spark, data_dir, "crawled_bottles").select("id", *measures)
    return typed.withColumns(to_columns(price_per_litre="price_eur / litres"))


@job
def fill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries in boutique rows with the most frequent country for the same region.

    ``source`` is 'given', 'inferred' or 'unknown'. For inferred values, ``support`` is the fraction of the region's
    rows that have that country, counting only rows with a non-null country.
    """
    bottles = load(spark, data_dir, "crawled_bottles").where("website = 'boutique'")
    rows = bottles.select(
        "id", *named(region=T.present("region"), country=T.present("country"))
    )
    rows = rows.withColumns(to_columns(area="lower(region)"))
    counts = (
        rows.where("area IS NOT NULL AND country IS NOT NULL")
        .groupBy("area", "country")
        .agg(*named(n="count(*)"))
    )
    region_modes = counts.groupBy("area").agg(
        *named(winner="min_by(country, (-n, country))", share="max(n) / sum(n)")
    )
    source = "CASE WHEN country IS NOT NULL THEN 'given' WHEN winner IS NOT NULL THEN 'inferred' ELSE 'unknown' END"
    imputed_cols = named(
        country="coalesce(country, winner)",
        source=source,
        support="if(country IS NULL, share, NULL)",
    )
    return lookup_join_non_null(rows, region_modes, "area", ["id"]).select(
        "id", "region", *imputed_cols
    )


@job
def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 8, fewest_peers: int = 5
) -> DataFrame:
    """Find price outliers within each appellation, such as those caused by missing decimal commas or per-case prices.

    An offer is 'high' or 'low' if it differs from the median by more than a factor of ``factor``. Appellations with
    fewer than ``fewest_peers`` priced offers are skipped. Even-sized groups use the lower median.
    """
    offers = get_current_offers(
        load(spark, data_dir, "crawled_bottles"), "appellation", "price"
    )
    priced = materialize(
        offers.select(
            "id", *named(appellation="lower(appellation)", price=N.price_eur("price"))
        )
    )
    priced = priced.where("appellation IS NOT NULL AND price IS NOT NULL")
    median_bounds = compute_median_bounds(priced, ["appellation"], "price").where(
        f"valued >= {fewest_peers}"
    )
    medians = median_bounds.selectExpr(
        "appellation", "lower_middle AS median_price", "valued AS peers"
    )
    direction = f"""CASE
        WHEN price > median_price * {factor} THEN 'high'
        WHEN price < median_price / {factor} THEN 'low' END"""
    with_medians = lookup_join(priced, medians, ["appellation"], "inner")
    return with_medians.withColumns(to_columns(direction=direction)).where(
        "direction IS NOT NULL"
    )


@job
def drinking_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers whose drinking window is open, opening or closing, by calendar year and colour.

    The window is parsed from ``apogee``, falling back to ``garde``. It spans the years in the text, or runs from the
    vintage to the single year following ``jusqu'en``. Durations such as ``5 à 10 ans`` yield no window.
    """
    offers = get_current_offers(
        load(spark, data_dir, "crawled_bottles"), "color", "vintage", "apogee", "garde"
    )
    years = T.extract_all_groups(
        "coalesce(apogee, garde)", f"(?<![0-9])({_YEAR_PATTERN})(?![0-9])"
    )
    periods = offers.select(
        *named(
            color="lower(color)",
            years=f"cast({years} AS array<int>)",
            until_only="contains(lower(coalesce(apogee, garde)), 'jusqu')",
            vintage=f"int({T.full_match_or_null('vintage', _YEAR_PATTERN)})",
        )
    )
    start_year = "CASE WHEN size(years) > 1 THEN array_min(years) WHEN until_only THEN vintage END"
    # Pre-aggregate by drinking window so that only distinct windows are exploded into years.
    windows = periods.groupBy(
        "color", *named(opens=start_year, closes="array_max(years)")
    ).agg(*named(n="count(*)"))
    return (
        windows.selectExpr(
            "*",
            "explode(CASE WHEN opens <= closes THEN sequence(opens, closes) END) AS calendar_year",
        )
        .groupBy("calendar_year", "color")
        .agg(
            *named(
                ready="sum(n)",
                opening="sum(if(calendar_year = opens, n, 0))",
                closing="sum(if(calendar_year = closes, n, 0))",
            )
        )
    )


@job
def catalogue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current offers by shop, colour and appellation, with ``depth`` identifying the aggregation level.

    Depth 3 is the appellation level and depth 0 is the grand total. A null colour or appellation at a level that groups
    by that column means the value is missing from the offers.
    """
    levels = ("website", "color", "appellation")
    offers = get_current_offers(
        load(spark, data_dir, "crawled_bottles"),
        "color",
        "appellation",
        "winery",
        "price",
    )
    lowercased = {name: f"lower({name})" for name in ("color", "appellation", "winery")}
    # Pre-aggregate by winery so that the rollup expands winery totals rather than individual offers.
    per_winery = (
        offers.select("website", *named(**lowercased, price=N.price_eur("price")))
        .groupBy(*levels, "winery")
        .agg(
            *named(
                offers="count(*)",
                priced="count(price)",
                spent="sum(price)",
                max_price="max(price)",
            )
        )
    )
    # A zero-count row ensures a grand total even when the catalogue is empty.
    zero_row = spark.range(1, numPartitions=1).selectExpr(
        "0L AS offers", "0L AS priced"
    )
    aggregations = named(
        depth=f"{len(levels)} - bit_count(grouping_id())",
        offers="sum(offers)",
        wineries="count(DISTINCT winery)",
        priced="sum(priced)",
        mean_price="try_divide(sum(spent), sum(priced))",
        max_price="max(max_price)",
    )
    rolled_up = (
        per_winery.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(*aggregations)
    )
    return rolled_up.where("offers > 0 OR depth = 0").selectExpr(
        "depth", "* EXCEPT (depth)"
    )
