"""Approximate aggregates over the full raw table, computed with bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.numbers import price_eur
from cuverie.functions.sql import named
from cuverie.plans.spellings import explode_spellings
from cuverie.registry import job
from cuverie.sinks.tables import Table, anti_join_on_key
from cuverie.sources.tables import load
from cuverie.workspace import resolve_output_dir

_DISTINCT_COUNT_EXPRS = {
    "urls": T.present("url"),
    "wineries": f"lower({T.present('winery')})",
    "blends": f"lower({T.present('grape')})",
}

# 2^14 registers give HyperLogLog a standard error below 1%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep the count error below 0.03% of all occurrences. The 0.45% threshold therefore includes every
# spelling at or above 0.5% and none below 0.4%. At most 250 spellings can reach 0.4%.
_NUM_COUNTERS = 10_000
_MIN_FREQUENT_SHARE = 0.0045
_MAX_FREQUENT_ITEMS = 250
_MAX_SKETCHES = 8192


def build_shop_sketches(bottles: DataFrame) -> DataFrame:
    """Return each shop's row count and a HyperLogLog sketch for each distinct-count field."""
    sketch_exprs = {
        name: f"hll_sketch_agg({expr}, {_REGISTER_BITS})"
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    }
    by_shop = bottles.groupBy(*named(website=T.present("website")))
    return by_shop.agg(*named(raw_rows="count(*)", **sketch_exprs))


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads into one row of estimates per shop, plus an overall row."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_EXPRS
    }
    aggregates = named(raw_rows="coalesce(sum(raw_rows), 0)", **estimates)
    per_shop = (
        sketches.groupBy("website").agg(*aggregates).selectExpr("false AS overall", "*")
    )
    return per_shop.union(
        sketches.agg(*aggregates).selectExpr("true", "string(NULL)", "*")
    )


@job
def approx_catalogue_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct product, winery and blend counts per shop and overall.

    Runs incrementally: sketches are stored with the ids they cover, so later runs add only unprocessed raw rows.
    """
    bottles = load(spark, data_dir, "crawled_bottles")
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/catalogue_summaries",
        build_shop_sketches(bottles).schema,
    )
    if table.exists():
        bottles = anti_join_on_key(
            bottles, table.attached("raw_ids", bottles.select("id").schema), "id"
        )
    table.append(build_shop_sketches(bottles), raw_ids=bottles.select("id"))
    return estimate_counts(table.read())


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per shop and colour over all crawled rows with a valid price.

    Each of ``p10`` to ``p99`` is an observed price with a relative rank error of at most 0.05%.
    """
    prices = load(spark, data_dir, "crawled_bottles").select(
        *named(
            website=T.present("website"),
            color=f"lower({T.present('color')})",
            price=price_eur("price"),
        )
    )
    quantiles_expr = f"percentile_approx(price, array({', '.join(map(str, _QUANTILES.values()))}), {_QUANTILE_ACCURACY})"
    price_stats = (
        prices.groupBy("website", "color")
        .agg(*named(prices="count(price)", bands=quantiles_expr))
        .where("prices > 0")
    )
    return price_stats.selectExpr(
        "* EXCEPT (bands)",
        *(f"bands[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
    )


@job
def approx_frequent_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grape spellings that account for roughly 0.5% or more of all occurrences, so curators can fix them first."""
    # Each task emits one sketch, so cap the partition count to limit how many are merged.
    occurrences = explode_spellings(load(spark, data_dir, "crawled_bottles")).coalesce(
        _MAX_SKETCHES
    )
    summary = occurrences.agg(
        *named(
            leaders=f"approx_top_k(lower(spelling), {_MAX_FREQUENT_ITEMS}, {_NUM_COUNTERS})",
            total_uses="count(*)",
        )
    )
    top_spellings = summary.selectExpr(
        "inline(leaders) AS (spelling, uses)", "total_uses"
    )
    return top_spellings.where(f"uses >= {_MIN_FREQUENT_SHARE} * total_uses")
