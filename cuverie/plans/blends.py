"""Parse and validate blends, resolve them against the grape vocabulary, and aggregate the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import blends as B
from cuverie.functions import text as T
from cuverie.functions.sql import (
    evaluate_once,
    to_columns,
    literal_list,
    named,
    case_when,
)
from cuverie.operators.graphs import with_component
from cuverie.operators.groups import leading, lookup_join, explode_with_position
from cuverie.operators.matching import Matcher
from cuverie.plans.offers import get_current_offers
from cuverie.plans.spellings import with_best_grape
from cuverie.plans.vocabulary import candidates, build_grape_matcher
from cuverie.registry import job
from cuverie.sinks.tables import publish
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir

PARSED_SHOPS = ("auction", "boutique")

# SQL expressions over ``components`` and ``choices``: whether parsing failed, and the blend with canonical names.
HAS_PARSE_ERROR = "array_contains(components.parse_error, true)"
RESOLVED_BLEND = B.format_blend(
    "components.share",
    "zip_with(components, choices, (part, best) -> coalesce(get(best, 0).target, part.grape_name))",
)

_EXACT_DECIMAL_TYPE = "decimal(37, 30)"


def with_components(
    bottles: DataFrame, shops: Sequence[str] = PARSED_SHOPS
) -> DataFrame:
    """Add ``components`` by parsing each blend with its shop's parser; null for shops not in ``shops``."""
    parsers = {
        "auction": B.parse_auction_components("_blend"),
        "boutique": B.boutique_components("grape"),
    }
    components = case_when(
        "website", {shop: parser for shop, parser in parsers.items() if shop in shops}
    )
    cleaned = bottles.withColumns(
        to_columns(
            _blend=case_when("website", {"auction": B.clean_auction_blend("grape")})
        )
    )
    return cleaned.withColumns(to_columns(components=components)).drop("_blend")


def with_grape_matches(
    parsed: DataFrame, matcher: Matcher, condition: str = "true"
) -> DataFrame:
    """Add the best grape match, if any, for each component of the rows that satisfy ``condition``."""
    names_expr = f"CASE WHEN {condition} THEN transform(components, part -> {T.fold('part.grape_name')}) END"
    return matcher.match_each(parsed, names_expr, "choices")


def exact_total(shares: str) -> str:
    """Build SQL for the exact decimal sum of an array of share strings; null on overflow."""
    add_share = f"try_cast(total + try_cast(share AS {_EXACT_DECIMAL_TYPE}) AS {_EXACT_DECIMAL_TYPE})"
    return f"aggregate({shares}, try_cast(0 AS {_EXACT_DECIMAL_TYPE}), (total, share) -> {add_share})"


def total(shares: str) -> str:
    """Build SQL for the sum of an array of shares as a double; null for an empty array."""
    approx_sum = f"aggregate({shares}, 0D, (total, share) -> total + double(share))"
    sum_expr = f"coalesce(double({exact_total(shares)}), {approx_sum})"
    return f"CASE size({shares}) WHEN 0 THEN NULL WHEN 1 THEN double({shares}[0]) ELSE {sum_expr} END"


def resolve_blends(bottles: DataFrame, matcher: Matcher, *extra_cols: str) -> DataFrame:
    """Return ``id``, ``extra_cols`` and a ``grapes`` array of (grape, share, score) for bottles from ``PARSED_SHOPS``.

    Components that resolve to the same grape are summed within the row to avoid shuffling the bottles. The array is
    empty or null if the blend cannot be parsed or matches no grape.
    """
    return resolve_components(
        with_components(bottles.where(f"website IN ({literal_list(PARSED_SHOPS)})")),
        matcher,
        *extra_cols,
    )


def resolve_components(
    parsed: DataFrame, matcher: Matcher, *extra_cols: str
) -> DataFrame:
    """Like ``resolve_blends``, but for bottles that already have a ``components`` column."""
    match_struct = "named_struct('grape', get(best, 0).target, 'score', get(best, 0).score, 'share', part.share)"
    matched = with_grape_matches(parsed, matcher, f"NOT {HAS_PARSE_ERROR}").selectExpr(
        "id",
        *extra_cols,
        f"zip_with(components, choices, (part, best) -> {match_struct}) AS parts",
    )
    grouped_by_grape = "transform(array_distinct(array_compact(parts.grape)), grape -> filter(parts, p -> p.grape = grape))"
    total_share = total("array_compact(same.share)")
    grape_struct = f"named_struct('grape', same[0].grape, 'share', {total_share}, 'score', array_min(same.score))"
    return matched.selectExpr(
        "id",
        *extra_cols,
        f"transform({grouped_by_grape}, same -> {grape_struct}) AS grapes",
    )


def explode_grape_shares(
    bottles: DataFrame, matcher: Matcher, *extra_cols: str
) -> DataFrame:
    """Return one (id, position, grape, share, score) row per bottle and canonical grape, plus ``extra_cols``."""
    exploded = explode_with_position(
        resolve_blends(bottles, matcher, *extra_cols),
        "grapes",
        "held",
        "id",
        *extra_cols,
    )
    return exploded.select("id", "position", "held.*", *extra_cols)


def validate_blends(bottles: DataFrame) -> DataFrame:
    """Return bottles with a parsed blend, adding ``components``, their ``shares`` and a validation ``verdict``."""
    verdict = f"""CASE
        WHEN {HAS_PARSE_ERROR} THEN 'unreadable'
        WHEN size(shares) = 0 THEN 'no_shares'
        WHEN exact IS NULL OR exact > 100 THEN 'over'
        WHEN size(shares) < size(components) THEN 'partial'
        WHEN exact < 100 THEN 'under'
        ELSE 'ok' END"""
    return (
        with_components(bottles)
        .selectExpr("* EXCEPT (components)", evaluate_once("components", "components"))
        .where("size(components) > 0")
        .withColumns(to_columns(shares="array_compact(components.share)"))
        .withColumns(to_columns(exact=exact_total("shares")))
        .withColumns(to_columns(verdict=verdict))
    )


def linked_grapes(bottles: DataFrame) -> DataFrame:
    """Return one (id, position, website, grape_name, share) row per grape guide link in the bottles' blends."""
    bottles_with_links = bottles.where("contains(grape, '/cepage_')")
    links = explode_with_position(
        bottles_with_links, B.extract_linked_grapes("grape"), "link", "id", "website"
    )
    return links.select("id", "position", "website", "link.*")


def _load_blends(spark: SparkSession, data_dir: str, *shops: str) -> DataFrame:
    bottles = load(spark, data_dir, "crawled_bottles", spread=True)
    return bottles.where(f"website IN ({literal_list(shops)})").select(
        "id", "website", "grape"
    )


def _load_matcher(spark: SparkSession, data_dir: str) -> Matcher:
    return build_grape_matcher(load(spark, data_dir, "business_grape"))


def _load_component_rows(spark: SparkSession, data_dir: str, shop: str) -> DataFrame:
    parsed = with_components(_load_blends(spark, data_dir, shop), [shop])
    return explode_with_position(parsed, "components", "part", "id").select(
        "id", "position", "part.*"
    )


@job
def blend_split_boutique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the boutique shop's blends into pieces, flagging any that still contain multiple percentages."""
    pieces = explode_with_position(
        _load_blends(spark, data_dir, "boutique"),
        B.split_boutique_blend("grape"),
        "piece",
        "id",
    )
    return pieces.withColumns(to_columns(unsplit=B.has_multiple_shares("piece")))


@job
def blend_parse_boutique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the share and grape name from each piece of the boutique shop's blends.

    Supported formats are ``70% Merlot``, ``Merlot (70%)``, ``30 à 40% Merlot``, ``Merlot 70%`` and plain ``Merlot``.
    Anything else with a percent sign is flagged in ``parse_error``.
    """
    return _load_component_rows(spark, data_dir, "boutique")


@job
def blend_parse_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the shares and grape names from the auction shop's blends.

    A blend without any percentage is not split and yields a single name with no share.
    """
    return _load_component_rows(spark, data_dir, "auction").drop("parse_error")


@job
def blend_resolve_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each auction blend with canonical grape names and report its lowest match score.

    Blends are formatted like ``70_merlot/30_syrah``. Names resolve to the closest grape with no similarity threshold,
    so a low ``lowest_score`` indicates an unreliable result.
    """
    parsed = with_components(_load_blends(spark, data_dir, "auction"), ["auction"])
    resolved = with_grape_matches(parsed, _load_matcher(spark, data_dir)).where(
        "size(choices) > 0"
    )
    lowest_score = (
        "array_min(transform(choices, best -> coalesce(get(best, 0).score, 0)))"
    )
    return resolved.select(
        "id",
        *named(
            blend=RESOLVED_BLEND,
            components="size(components)",
            lowest_score=lowest_score,
        ),
    )


@job
def blend_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract grapes and shares from blends listed as links to a shop's grape guide."""
    return linked_grapes(load(spark, data_dir, "crawled_bottles")).drop("website")


@job
def blend_resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each grape guide link in a blend to its canonical grape and share.

    Links that resolve to the same grape are not merged, and shares are unchanged. A name with no letter in common with
    any verified grape is kept, with a null grape and a score of 0.
    """
    links = linked_grapes(load(spark, data_dir, "crawled_bottles")).withColumns(
        to_columns(folded=T.fold("grape_name"))
    )
    return with_best_grape(links, _load_matcher(spark, data_dir)).drop("folded")


@job
def blend_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each parsed blend's shares are complete and sum to 100.

    ``verdict`` reports the most severe issue: 'unreadable', 'no_shares', 'over', 'partial' (a share is missing),
    'under', or otherwise 'ok'. Shares are summed as decimals, so 33.3 + 33.3 + 33.4 is exactly 100.
    """
    metric_cols = named(
        components="size(components)", with_share="size(shares)", total=total("shares")
    )
    return validate_blends(_load_blends(spark, data_dir, *PARSED_SHOPS)).select(
        "id", "website", *metric_cols, "verdict"
    )


@job
def bottle_grape_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bridge table that links each bottle to its canonical grapes and their shares.

    Shares are kept as listed by the shop, even if they don't sum to 100. ``score`` is the lowest match score among the
    names that resolved to the grape.
    """
    shares = explode_grape_shares(
        _load_blends(spark, data_dir, *PARSED_SHOPS),
        _load_matcher(spark, data_dir),
        "website",
    )
    bottle_grapes = shares.select("id", "grape", "website", "share", "score")
    return publish(
        bottle_grapes, f"{resolve_output_dir(spark, output_dir)}/bottle_grapes"
    )


@job
def grape_mix_by_appellation(
    spark: SparkSession, data_dir: str, grapes: int = 5
) -> DataFrame:
    """Return the most common grapes in each appellation's current offers.

    ``presence`` is the fraction of the appellation's offers with a resolved blend that contain the grape, and
    ``mean_share`` is the mean of its non-null shares.
    """
    offers = get_current_offers(
        load(spark, data_dir, "crawled_bottles"), "appellation", "grape"
    )
    appellation_offers = offers.where("appellation IS NOT NULL").withColumns(
        to_columns(appellation="lower(appellation)")
    )
    # Every offer has exactly one first grape, so counting those gives the appellation's total without a second pass.
    counts = materialize(
        explode_grape_shares(
            appellation_offers, _load_matcher(spark, data_dir), "appellation"
        )
        .groupBy("appellation", "grape")
        .agg(
            *named(
                offers="count(*)",
                mean_share="avg(share)",
                firsts="count_if(position = 1)",
            )
        )
    )
    totals = counts.groupBy("appellation").agg(*named(all_offers="sum(firsts)"))
    top_grapes = leading(counts, ["appellation"], "offers DESC, grape", grapes)
    return top_grapes.join(totals, "appellation").selectExpr(
        "appellation",
        "place",
        "grape",
        "offers",
        "offers / all_offers AS presence",
        "mean_share",
    )


@job
def grape_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vocabulary entries that share synonyms and count the bottles in each group.

    Groups are connected components, so links are transitive. Each is named after its alphabetically first grape.
    """
    vocabulary = materialize(candidates(load(spark, data_dir, "business_grape")))
    # Link each grape to the minimum grape sharing a candidate, which connects them without generating all pairs.
    representatives = vocabulary.groupBy("candidate").agg(*named(b="min(grape)"))
    edges = lookup_join(
        vocabulary.selectExpr("candidate", "grape AS a"), representatives, ["candidate"]
    )
    grapes = with_component(vocabulary.select("grape").distinct(), "grape", edges)
    groups = grapes.groupBy("component").agg(
        *named(group_name="min(grape)", members="int(count(*))")
    )
    matcher = Matcher(vocabulary.selectExpr("grape AS target", "candidate"))
    bottle_grapes = explode_grape_shares(
        _load_blends(spark, data_dir, *PARSED_SHOPS), matcher
    ).select("id", "grape")
    bottle_counts = (
        lookup_join(bottle_grapes, grapes, ["grape"])
        .groupBy("component")
        .agg(*named(bottles="count(DISTINCT id)"))
    )
    enriched = lookup_join(
        grapes, lookup_join(groups, bottle_counts, ["component"]), ["component"]
    )
    return enriched.selectExpr(
        "grape", "group_name", "members", "coalesce(bottles, 0) AS bottles"
    )
