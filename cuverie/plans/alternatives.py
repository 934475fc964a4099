"""Nearest-neighbor search for wines from other wineries with a similar blend, without comparing all pairs.

The overlap of two blends is the sum of the smaller share of each common grape. A blend's best match on a subset of its
grapes has them in about the same proportions, with the largest possible total share. Wines are therefore bucketed by
grape subset and quantized proportions. Each bucket keeps the top few wines by total share, and a blend is compared
only with the wines in its own buckets. The cost is linear in the number of blends, however common a grape is.

This is approximate, with high recall. An optional exact pass then searches only for wines that beat those results.
"""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import (
    group_by_hashed_keys,
    leading,
    lookup_join,
    explode_with_position,
    without_broadcast,
)
from cuverie.operators.matching import Matcher
from cuverie.operators.ordered import assign_slices
from cuverie.plans.blends import validate_blends, resolve_components
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.plans.wines import WINE_KEY, get_keyed_offers
from cuverie.registry import job
from cuverie.sources.tables import load
from cuverie.workspace import materialize

# Subsets use only a blend's main grapes. Every other grape still gets its own bucket and counts toward the overlap.
_MAX_MAIN_GRAPES = 5

# Quantization levels for proportions, from 0 (proportions ignored) to 20 (steps of 5%).
_PARTS = (0, 3, 8, 20)

_WINES_PER_TILE = 256

_OVERLAP = """aggregate(blend, 0D, (total, own) -> total + aggregate(
    other.blend, 0D, (common, its) -> if(its.grape = own.grape, least(its.share, own.share), common)))"""

# A candidate wine for a blend. ``distance`` is the negated overlap, so the closest candidate sorts first.
_CHOICE = f"named_struct('distance', -{_OVERLAP}, 'similar_id', other.wine_id, 'winery_key', other.winery_key)"


def get_wine_blends(bottles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return (wine_id, winery_key, blend_id, blend) from each wine's latest offer with a complete blend, if any."""
    offers = materialize(get_keyed_offers(bottles, "grape"))
    complete_blends = resolve_components(
        validate_blends(offers).where("verdict = 'ok'"), matcher, *WINE_KEY
    )
    blend_expr = "sort_array(transform(filter(grapes, held -> held.share > 0), held -> (held.share, held.grape)), false)"
    latest_aggs = named(blend_id="max(id)", blend=f"max_by({blend_expr}, id)")
    blends = (
        complete_blends.where("size(grapes) > 0").groupBy(*WINE_KEY).agg(*latest_aggs)
    )
    wines = (
        offers.groupBy(*WINE_KEY)
        .agg(*named(wine_id="min(id)"))
        .join(blends, list(WINE_KEY))
    )
    return wines.select("wine_id", "winery_key", "blend_id", "blend")


def find_closest_wines(
    wines: DataFrame, count: int = 5, exact: bool = False
) -> DataFrame:
    """Return (wine_id, place, blend_id, similar_id, overlap) for ``count`` alternatives per ``get_wine_blends`` row.

    If a wine has fewer alternatives, the single-grape buckets ensure that all are returned. ``exact`` guarantees the
    true nearest neighbors, at a cost that can be quadratic in the number of distinct blends containing a grape.
    """

    def get_top_candidates(
        df: DataFrame, keys: list[str], *sort_exprs: str
    ) -> DataFrame:
        """Keep enough top rows per group that its top ``count`` remain after excluding any one winery."""
        order_by = ", ".join([*sort_exprs, "other.wine_id"])
        return leading(
            leading(df, [*keys, "other.winery_key"], order_by, count).drop("place"),
            keys,
            order_by,
            2 * count,
        )

    def merge_top_candidates(scored: DataFrame) -> DataFrame:
        """Merge and deduplicate each blend's few short candidate arrays, using the ``get_top_candidates`` limits."""
        same_winery_count = (
            "size(filter(kept, earlier -> earlier.winery_key <=> choice.winery_key))"
        )
        should_keep = f"size(kept) < {2 * count} AND NOT (get(kept, size(kept) - 1) <=> choice) AND {same_winery_count} < {count}"
        merge_lambda = (
            f"(kept, choice) -> if({should_keep}, kept || array(choice), kept)"
        )
        top_choices = f"aggregate(sort_array(flatten(lists)), slice(lists[0], 1, 0), {merge_lambda}) AS choices"
        return (
            group_by_hashed_keys(scored, ["blend"])
            .agg(*named(lists="collect_list(choices)"))
            .selectExpr("blend", top_choices)
        )

    wines = materialize(wines)
    # Sorting by arrays is slow. With the hash as the leading key, arrays are only compared with their duplicates.
    hashed = wines.selectExpr(
        "xxhash64(blend) AS _hash",
        "blend",
        "struct(wine_id, winery_key, blend) AS other",
    )
    blends = (
        get_top_candidates(hashed, ["_hash", "blend"])
        .groupBy("_hash", "blend")
        .agg(*named(others="collect_list(other)"))
    )
    blends = materialize(
        blends.select("blend", "others", *named(shelves=_blend_buckets()))
    )
    bucketed = blends.selectExpr("blend", "others", "inline(shelves)")
    top_per_bucket = get_top_candidates(
        bucketed.selectExpr("shelf", "amount", "explode(others) AS other"),
        ["shelf"],
        "amount DESC",
    )
    buckets = top_per_bucket.groupBy("shelf").agg(*named(others="collect_list(other)"))
    candidates = lookup_join(
        bucketed.select("blend", "shelf"),
        without_broadcast(buckets),
        ["shelf"],
        "inner",
    )
    top_matches = merge_top_candidates(
        candidates.selectExpr(
            "blend", f"transform(others, other -> {_CHOICE}) AS choices"
        )
    )
    if exact:
        top_matches = materialize(top_matches)
        thresholds = top_matches.selectExpr(
            "blend", f"coalesce(-get(choices, {2 * count - 1}).distance, 0) AS bar"
        )
        closer_matches = _find_overlaps_above_threshold(
            thresholds, blends.selectExpr("blend", "explode(others) AS other")
        ).distinct()
        closer_matches = get_top_candidates(
            closer_matches.withColumns(to_columns(choice=_CHOICE)),
            ["blend"],
            "choice.distance",
        )
        top_matches = merge_top_candidates(
            top_matches.union(
                closer_matches.selectExpr("blend", "array(choice) AS choices")
            )
        )
    other_winery_choices = (
        f"slice(filter(choices, choice -> choice.winery_key <> winery_key), 1, {count})"
    )
    ranked = explode_with_position(
        lookup_join(wines, top_matches, ["blend"], "inner"),
        other_winery_choices,
        "choice",
        "wine_id",
        "blend_id",
    )
    match_cols = "choice.similar_id", "-choice.distance AS overlap"
    return ranked.selectExpr("wine_id", "position AS place", "blend_id", *match_cols)


def _find_overlaps_above_threshold(
    thresholds: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return (blend, other) for every wine whose overlap with a blend exceeds that blend's threshold (``bar``).

    Each grape's wines are sorted by share and split into tiles. If a grape is the first in the blend that a wine also
    contains, the overlap is at most the smaller share plus the blend's remaining shares. This bound prunes whole tiles.
    """
    tiles = assign_slices(
        candidates.selectExpr("other", "inline(blend)"),
        ["grape"],
        "share",
        _WINES_PER_TILE,
    )
    tiles = tiles.groupBy("grape", "_slice").agg(
        *named(others="collect_list(other)", top="max(share)")
    )
    remaining_share = "aggregate(slice(blend, at + 2, size(blend)), 0D, (sum, one) -> sum + one.share) AS later"
    probes = thresholds.selectExpr("*", "posexplode(blend) AS (at, held)").selectExpr(
        "blend", "bar", "held.*", remaining_share
    )
    candidate_tiles = lookup_join(
        probes.where("share + later > bar"),
        without_broadcast(tiles),
        ["grape"],
        "inner",
    )
    wines_above_threshold = (
        f"explode(filter(others, other -> {_OVERLAP} > bar)) AS other"
    )
    return candidate_tiles.where("top + later > bar").selectExpr(
        "blend", wines_above_threshold
    )


def _blend_buckets() -> str:
    """Build a SQL array of a blend's buckets, each with its key (``shelf``) and total grape share (``amount``)."""
    masks = f"sequence(0, shiftleft(1, least(size(blend), {_MAX_MAIN_GRAPES})) - 1)"
    subset = (
        f"filter(slice(blend, 1, {_MAX_MAIN_GRAPES}), (held, i) -> getbit(mask, i) = 1)"
    )
    subsets = (
        f"transform(filter({masks}, mask -> bit_count(mask) > 1), mask -> {subset})"
    )
    total_lambda = "grapes -> named_struct('grapes', grapes, 'amount', aggregate(grapes, 0D, (sum, held) -> sum + held.share))"
    subsets_with_totals = (
        f"transform(transform(blend, held -> array(held)) || {subsets}, {total_lambda})"
    )
    quantized = "sort_array(transform(mix.grapes, held -> (held.grape, round(parts * held.share / mix.amount))))"
    bucket = (
        f"named_struct('shelf', xxhash64(parts, {quantized}), 'amount', mix.amount)"
    )
    buckets = f"transform(if(size(mix.grapes) = 1, array(0), array{_PARTS}), parts -> {bucket})"
    return f"flatten(transform({subsets_with_totals}, mix -> {buckets}))"


@job
def similar_wines(
    spark: SparkSession, data_dir: str, alternatives: int = 5, exact: bool = False
) -> DataFrame:
    """Find the closest wines from other wineries for each wine with a complete blend (approximate by default)."""
    matcher = build_grape_matcher(load(spark, data_dir, "business_grape"))
    return find_closest_wines(
        get_wine_blends(load(spark, data_dir, "crawled_bottles"), matcher),
        alternatives,
        exact,
    )
