"""Find grape synonyms with dissimilar spellings by comparing shop and rating service descriptions of the same wine."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.sql import evaluate_once, to_columns, named
from cuverie.operators.groups import lookup_join, without_broadcast
from cuverie.plans.spellings import split_spellings, with_best_grape
from cuverie.plans.vocabulary import candidates, build_grape_matcher
from cuverie.plans.wines import join_offer_ratings
from cuverie.registry import job
from cuverie.sources.ratings_api import get_latest_details
from cuverie.sources.tables import load
from cuverie.workspace import materialize


def _normalized_name_set(names: str) -> str:
    return f"array_distinct(filter(transform({names}, name -> {T.fold('name')}), folded -> folded <> ''))"


def find_unmatched_terms(offers: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Return (vintage_id, term, unmatched) for each spelling in an offer's ``grape`` missing from its vintage's details.

    ``unmatched`` holds the grapes in the details that are missing from the offer. Vintages with no grapes are skipped.
    """
    detail_grapes = get_latest_details(
        detail_fetches, listed=_normalized_name_set("wine.grapes.name")
    ).where("size(listed) > 0")
    joined = lookup_join(
        offers.where("vintage_id IS NOT NULL").select("vintage_id", "grape"),
        detail_grapes,
        ["vintage_id"],
        "inner",
    )
    joined = joined.selectExpr(
        "vintage_id",
        "listed",
        evaluate_once(_normalized_name_set(split_spellings("grape")), "terms"),
    )
    return joined.selectExpr(
        "vintage_id",
        "explode(array_except(terms, listed)) AS term",
        "array_except(listed, terms) AS unmatched",
    )


@job
def propose_grape_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shop spelling that the rating service doesn't use, propose the grape the service lists instead.

    After removing names common to both sources, ``term_vintages`` counts the vintages where the term is unmatched.
    ``proposed`` is the unmatched grape that co-occurs with it in the most ``vintages``. ``known`` flags synonyms already
    in the vocabulary, and ``current_grape`` is the grape the term currently resolves to.
    """
    responses = load(spark, data_dir, "explore_responses", spread=True)
    vocabulary = load(spark, data_dir, "business_grape")
    offers = join_offer_ratings(
        load(spark, data_dir, "crawled_bottles"), responses, "grape"
    )
    terms = materialize(
        find_unmatched_terms(offers, load(spark, data_dir, "vintage_details"))
    )
    by_pair = terms.selectExpr(
        "term", "vintage_id", "explode(unmatched) AS grape"
    ).groupBy("term", "grape")
    pair_counts = by_pair.agg(*named(votes="count(DISTINCT vintage_id)"))
    top_pairs = pair_counts.groupBy("term").agg(
        *named(proposed="min_by(grape, (-votes, grape))", vintages="max(votes)")
    )
    term_counts = terms.groupBy("term").agg(
        *named(term_vintages="count(DISTINCT vintage_id)")
    )
    known_synonyms = candidates(vocabulary).selectExpr(
        "candidate AS term", "grape AS proposed", "true AS known"
    )
    proposals = top_pairs.join(without_broadcast(term_counts), "term").join(
        known_synonyms, ["term", "proposed"], "left"
    )
    proposals = proposals.withColumns(to_columns(folded="term", known="known IS TRUE"))
    resolved = with_best_grape(
        proposals, build_grape_matcher(vocabulary), "current_grape"
    )
    return resolved.select(
        "term", "proposed", "vintages", "term_vintages", "known", "current_grape"
    )
