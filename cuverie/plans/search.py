"""Search the rating service's vintages by filter criteria, value for money and food pairing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.functions.sql import between, to_columns, literal, named
from cuverie.operators.groups import lookup_join
from cuverie.operators.ordered import (
    assign_slices,
    with_row_number,
    with_running_aggregates,
)
from cuverie.registry import job
from cuverie.sources import ratings_api as api
from cuverie.sources.tables import load
from cuverie.workspace import materialize


@dataclass(frozen=True)
class Search:
    """Filter, sort and pagination options for a vintage search. Filters set to None are ignored."""

    min_rating: float | None = 3.5
    min_price: float | None = 7
    max_price: float | None = 30
    wine_type: int | None = 1
    country: str | None = None
    order_by: str = "discount_percent"
    descending: bool = True
    page_size: int = 25
    first_page: int | None = None
    last_page: int | None = None

    def __post_init__(self):
        if self.order_by not in ("discount_percent", "price", "rating", "name"):
            raise ValueError(f"cannot order by {self.order_by}")
        if self.page_size < 1:
            raise ValueError("a page holds at least one result")


def _discount_percent(price: str, former_price: str) -> str:
    """Build the discount percentage, rounded half up by decimal integer division to avoid floating-point error at ties."""
    current, former = (
        f"try_cast({amount} AS decimal(30, 16))" for amount in (price, former_price)
    )
    exact = f"((20000 * ({former} - {current}) + {former}) div nullif(2 * {former}, 0)) * 0.01"
    double_fallback = f"100 - try_divide(100 * {price}, {former_price})"
    percent = f"coalesce(try_cast({exact} AS decimal(5, 2)), try_cast({double_fallback} AS decimal(5, 2)))"
    return f"CASE WHEN {former_price} > {price} THEN {percent} ELSE cast(0 AS decimal(5, 2)) END"


def search_vintages(responses: DataFrame, search: Search) -> DataFrame:
    """Return the vintages whose latest match meets the search criteria, unsorted."""
    vintages = api.get_latest_matches(
        responses,
        name="vintage.name",
        rating="vintage.statistics.ratings_average",
        price="price.amount",
        former_price="price.discounted_from",
        wine_type="vintage.wine.type_id",
        country="vintage.wine.region.country.name",
    )
    predicates = [
        between("rating", search.min_rating, None),
        between("price", search.min_price, search.max_price),
        between("wine_type", search.wine_type, search.wine_type),
        "true" if search.country is None else f"country = {literal(search.country)}",
    ]
    discount = f"{_discount_percent('price', 'former_price')} AS discount_percent"
    return vintages.where(" AND ".join(predicates)).selectExpr(
        "vintage_id", "name", "rating", "price", discount
    )


@job
def catalogue_search_pages(
    spark: SparkSession, data_dir: str, search: Search = Search()
) -> DataFrame:
    """Search the collected vintages and paginate the results. Defaults to well-rated reds sorted by discount."""
    results = search_vintages(
        load(spark, data_dir, "explore_responses", spread=True), search
    )
    sort_order = (
        F.desc(search.order_by)
        if search.descending
        else F.asc_nulls_last(search.order_by)
    )
    numbered = with_row_number(results, [sort_order, "vintage_id"], "result_no")
    paginated = numbered.withColumns(
        to_columns(page_no=f"(result_no - 1) div {search.page_size} + 1")
    )
    return paginated.where(between("page_no", search.first_page, search.last_page))


@job
def best_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vintages on each region's Pareto frontier of rating and price.

    Uses each vintage's latest match and keeps ties. ``rivals`` is the number of vintages compared in the region.
    """
    region_key = ["country", "region"]
    vintages = api.get_latest_matches(
        load(spark, data_dir, "explore_responses", spread=True),
        country="vintage.wine.region.country.name",
        region="vintage.wine.region.name",
        name="vintage.name",
        rating="vintage.statistics.ratings_average",
        price="price.amount",
    )
    eligible = materialize(
        vintages.where(
            "country IS NOT NULL AND region IS NOT NULL AND rating > 0 AND price > 0"
        )
    )
    # A vintage is Pareto-optimal if it is the cheapest at its rating and cheaper than every higher-rated vintage.
    rating_levels = eligible.groupBy(*region_key, "rating").agg(
        *named(price="min(price)", n="count(*)")
    )
    rating_levels = with_running_aggregates(
        assign_slices(rating_levels, region_key, "rating"),
        region_key,
        "rating",
        before={"worse": ("sum", "n")},
        after={"better": ("sum", "n"), "better_from": ("min", "price")},
    )
    non_dominated = rating_levels.where("better_from IS NULL OR price < better_from")
    frontier = non_dominated.selectExpr(
        *region_key, "rating", "price", "worse + n + better AS rivals"
    )
    return lookup_join(eligible, frontier, [*region_key, "rating", "price"], "inner")


@job
def food_grape_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each food-grape pair: its observed co-occurrence divided by that expected by chance.

    Foods come from each vintage's latest match and grapes from its latest detail document. A ``lift`` of 1 means independence.
    """
    foods = api.get_latest_matches(
        load(spark, data_dir, "explore_responses", spread=True),
        foods="array_distinct(array_compact(vintage.wine.style.food.name))",
    )
    grapes = api.get_latest_details(
        load(spark, data_dir, "vintage_details"),
        grapes="array_distinct(array_compact(wine.grapes.name))",
    )
    # Null means "any", as in CUBE, so one pass yields the pair counts, food and grape subtotals, and grand total.
    counts = materialize(
        foods.where("size(foods) > 0")
        .join(grapes.where("size(grapes) > 0"), "vintage_id")
        .selectExpr("explode(concat(foods, array(NULL))) AS food", "grapes")
        .selectExpr("food", "explode(concat(grapes, array(NULL))) AS grape")
        .groupBy("food", "grape")
        .agg(*named(vintages="count(*)"))
    )
    (total_vintages,) = counts.selectExpr("coalesce(max(vintages), 0)").first()
    pairs = counts.where("food IS NOT NULL AND grape IS NOT NULL")
    for key, other_key in (("food", "grape"), ("grape", "food")):
        pairs = lookup_join(
            pairs,
            counts.where(f"{other_key} IS NULL").selectExpr(
                key, f"vintages AS with_{key}"
            ),
            [key],
        )
    lift = f"vintages * {total_vintages}D / (double(with_food) * with_grape) AS lift"
    return pairs.selectExpr("food", "grape", "vintages", lift)
