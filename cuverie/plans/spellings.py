"""Extract shops' grape spellings, fuzzy-match them to the vocabulary and build reports for curator review."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.blends import extract_raw_spellings
from cuverie.functions.sql import to_columns, literal_list, named
from cuverie.operators.graphs import with_component
from cuverie.operators.groups import lookup_join, explode_with_position
from cuverie.operators.matching import Matcher
from cuverie.operators.ordered import with_row_number
from cuverie.operators.similar_pairs import similar_pairs
from cuverie.plans.vocabulary import get_current_entries, build_grape_matcher
from cuverie.registry import job
from cuverie.sinks.tables import publish
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir


def split_spellings(blend: str) -> str:
    """Build an expression that splits a blend into trimmed grape spellings, dropping null placeholders."""
    trimmed = f"transform({extract_raw_spellings(blend)}, piece -> {T.trim('piece')})"
    return f"filter({trimmed}, piece -> piece NOT IN ({literal_list(T.NULL_PLACEHOLDERS)}))"


def explode_spellings(bottles: DataFrame, once_per_bottle: bool = False) -> DataFrame:
    """Explode the bottles' blends into one row per ``spelling`` occurrence."""
    spellings_expr = (
        f"array_distinct({split_spellings('grape')})"
        if once_per_bottle
        else split_spellings("grape")
    )
    return bottles.selectExpr(f"explode({spellings_expr}) AS spelling")


def count_spellings(bottles: DataFrame, once_per_bottle: bool = False) -> DataFrame:
    """Return one (spelling, uses, folded) row per distinct spelling, so downstream steps process each only once."""
    counts = (
        explode_spellings(bottles, once_per_bottle)
        .groupBy("spelling")
        .agg(*named(uses="count(*)"))
    )
    return counts.withColumns(to_columns(folded=T.fold("spelling")))


def count_normalized_spellings(bottles: DataFrame) -> DataFrame:
    """Return one (folded, uses) row per normalized spelling."""
    return count_spellings(bottles).groupBy("folded").agg(*named(uses="sum(uses)"))


def with_best_grape(
    spellings: DataFrame,
    matcher: Matcher,
    grape_col: str = "grape",
    score_col: str = "score",
) -> DataFrame:
    """Add the best grape match for ``folded`` and its score, or null and 0 if no grape shares a letter with it."""
    best_match = {
        grape_col: "get(_choices, 0).target",
        score_col: "coalesce(get(_choices, 0).score, 0)",
    }
    return (
        matcher.match(spellings, "folded", "_choices")
        .withColumns(to_columns(**best_match))
        .drop("_choices")
    )


@job
def resolve_grape_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table that maps every raw spelling to the closest verified grape.

    ``score`` ranges from 0 to 100 and ignores case, accents and punctuation. The best match is accepted without a
    threshold; ``grape_match_review`` lists the low-confidence matches.
    """
    spellings = count_spellings(load(spark, data_dir, "crawled_bottles"))
    resolved = with_best_grape(
        spellings, build_grape_matcher(load(spark, data_dir, "business_grape"))
    )
    mapping = resolved.select("spelling", "folded", "uses", "grape", "score")
    return publish(mapping, f"{resolve_output_dir(spark, output_dir)}/grape_spellings")


@job
def grape_spelling_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw spellings with their normalized forms, numbered in code point order, for curator review.

    ``same_fold`` counts the spellings that differ from this one only in case, accents or punctuation, including itself.
    """
    numbered = with_row_number(
        count_spellings(load(spark, data_dir, "crawled_bottles")),
        ["spelling"],
        "sort_no",
    )
    variant_counts = numbered.groupBy("folded").agg(*named(same_fold="count(*)"))
    title_case_expr = f"{T.title_case('spelling')} AS titled"
    return lookup_join(numbered, variant_counts, ["folded"]).selectExpr(
        "spelling", "uses", "sort_no", title_case_expr, "folded", "same_fold"
    )


@job
def grape_spelling_notes(
    spark: SparkSession, data_dir: str, typo_score: int = 80
) -> DataFrame:
    """Classify how each raw spelling differs from the name of its closest grape.

    The ``note`` is 'exact', 'case', 'accents', 'punctuation', 'synonym', 'abbreviation', 'typo' or 'unknown'.
    """
    vocabulary = load(spark, data_dir, "business_grape")
    resolved = with_best_grape(
        count_spellings(load(spark, data_dir, "crawled_bottles")),
        build_grape_matcher(vocabulary),
    )
    canonical_names = get_current_entries(vocabulary).select(
        "grape", *named(name=T.trim("name"))
    )
    note = f"""CASE
        WHEN spelling = name THEN 'exact'
        WHEN lower(spelling) = lower(name) THEN 'case'
        WHEN {T.lower_unaccented("spelling")} = {T.lower_unaccented("name")} THEN 'accents'
        WHEN folded = grape THEN 'punctuation'
        WHEN score = 100 THEN 'synonym'
        WHEN startswith(grape, folded) THEN 'abbreviation'
        WHEN score >= {typo_score} THEN 'typo'
        ELSE 'unknown' END"""
    return lookup_join(resolved, canonical_names, ["grape"]).select(
        "spelling", "uses", "grape", "score", *named(note=note)
    )


@job
def grape_match_review(
    spark: SparkSession, data_dir: str, sure_score: int = 90, safe_lead: int = 5
) -> DataFrame:
    """Return the top three grapes for each spelling with a weak or ambiguous match.

    A match is weak if it scores below ``sure_score``, and ambiguous if its margin over the runner-up is below ``safe_lead``.
    """
    spellings = count_normalized_spellings(load(spark, data_dir, "crawled_bottles"))
    ranked = build_grape_matcher(load(spark, data_dir, "business_grape")).match(
        spellings, "folded", "choices", 3
    )
    best_score = "get(choices, 0).score"
    second_score = "get(choices, 1).score"
    low_confidence = ranked.where(
        f"{best_score} < {sure_score} OR {best_score} - {second_score} < {safe_lead}"
    )
    choices = explode_with_position(
        low_confidence, "choices", "option", "folded", "uses"
    )
    return choices.selectExpr(
        "folded",
        "position AS choice",
        "option.target AS grape",
        "option.score AS score",
        "uses",
    )


@job
def vocabulary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spellings that would resolve to a different grape if all pending vocabulary entries were verified.

    Run this before approving entries. Scores can also decrease, because a newer entry replaces an older one of the same
    name, including its variants.
    """
    vocabulary = load(spark, data_dir, "business_grape")
    spellings = count_spellings(
        load(spark, data_dir, "crawled_bottles"), once_per_bottle=True
    )
    for version, entries in {
        "old": vocabulary,
        "new": vocabulary.withColumns(to_columns(verified="true")),
    }.items():
        spellings = with_best_grape(
            spellings,
            build_grape_matcher(entries),
            f"{version}_grape",
            f"{version}_score",
        )
    changed = spellings.where("old_grape IS DISTINCT FROM new_grape")
    return changed.selectExpr(
        "spelling",
        "old_grape",
        "old_score",
        "new_grape",
        "new_score",
        "uses AS bottles",
    )


@job
def grape_spelling_clusters(
    spark: SparkSession, data_dir: str, threshold: int = 90
) -> DataFrame:
    """Cluster near-duplicate spellings as vocabulary proposals, with each cluster's most frequent one as ``leader``.

    Clusters are the connected components of pairs scoring at least ``threshold``. The vocabulary is not used, so grapes
    missing from it are also included.
    """
    spellings = materialize(
        count_normalized_spellings(load(spark, data_dir, "crawled_bottles"))
    ).where("folded <> ''")
    members = with_component(
        spellings,
        "folded",
        similar_pairs(spellings.selectExpr("folded AS text"), threshold),
    )
    clusters = members.groupBy("component").agg(
        *named(leader="min_by(folded, (-uses, folded))", members="count(*)")
    )
    return lookup_join(members, clusters, ["component"]).select(
        "folded", "uses", "leader", "members"
    )
