"""Fuzzy-match shops' winery spellings against the rating service's much larger list of wineries."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.sql import evaluate_once, to_columns, named
from cuverie.operators.groups import lookup_join
from cuverie.operators.name_index import NameIndex
from cuverie.registry import job
from cuverie.sinks.tables import publish
from cuverie.sources.ratings_api import matches
from cuverie.sources.tables import load
from cuverie.workspace import materialize, resolve_output_dir


def resolve_spellings(raw_spellings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fuzzy-match raw spellings to reference names, ignoring case, accents and punctuation. Each input has one column.

    Returns one row per distinct, trimmed, non-missing ``spelling`` with its normalized form (``folded``) and count (``uses``).
    ``score`` is the best score over all normalized names, ``tied`` is the number of names with that score, and ``closest``
    is the first of them in sort order. No threshold applies; if no name shares a letter with the spelling, they are 0, 0 and null.
    """
    raw_counts = raw_spellings.toDF("word").groupBy("word").agg(*named(uses="count(*)"))
    spellings = raw_counts.groupBy(*named(spelling=T.present("word"))).agg(
        *named(uses="sum(uses)")
    )
    spellings = materialize(
        spellings.where("spelling IS NOT NULL").withColumns(
            to_columns(name=T.fold("spelling"))
        )
    )
    targets = (
        vocabulary.toDF("name")
        .distinct()
        .selectExpr(evaluate_once(T.fold("name"), "target"))
        .distinct()
    )
    closest_matches = NameIndex(
        targets.selectExpr("target", "target AS candidate")
    ).closest(spellings.select("name").distinct())
    best_match = named(
        closest="get(choices, 0).target", score="coalesce(get(choices, 0).score, 0)"
    )
    return lookup_join(spellings, closest_matches, ["name"]).select(
        "spelling", *named(folded="name"), "uses", *best_match, "tied"
    )


@job
def resolve_winery_spellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table that maps each shop spelling of a winery to the closest winery in the rating service."""
    known_wineries = matches(
        load(spark, data_dir, "explore_responses", spread=True)
    ).select("vintage.wine.winery.name")
    resolved = resolve_spellings(
        load(spark, data_dir, "crawled_bottles").select("winery"), known_wineries
    )
    path = f"{resolve_output_dir(spark, output_dir)}/winery_spellings"
    return publish(resolved.withColumnRenamed("closest", "winery"), path)
