"""Entity resolution across shops for wines whose name, winery or vintage is misspelled or missing.

Offers with the same keys, complete or not, form a profile. Names are used only for blocking, to generate candidate
pairs of profiles. A classifier then scores each pair on other attributes: appellation, colour, alcohol, blend and
price. No manual labels are needed because the exact keys supply them: offers of the same exactly matched wine are
positive examples, and adjacent wines in a winery's range are negative examples.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.functions import numbers as N
from cuverie.functions import text as T
from cuverie.functions.arrays import last
from cuverie.functions.sql import to_columns, named
from cuverie.learning.models import save_and_reload_model, write_report
from cuverie.operators.graphs import with_component
from cuverie.operators.groups import latest_per_group, lookup_join, without_broadcast
from cuverie.operators.ordered import with_row_number
from cuverie.plans.offers import get_current_offers
from cuverie.plans.wines import (
    HAS_WINE_KEY,
    KEY_SOURCE_FIELDS,
    UNIT_PRICE,
    WINE_KEY,
    tokenize_name,
    with_wine_keys,
)
from cuverie.registry import job
from cuverie.sources.tables import load
from cuverie.workspace import materialize, materialize_with_metrics, resolve_output_dir

PROFILES_PER_TILE = 512

_EQUALITY_FEATURE = "2 * int({a} = {b}) - 1"

# Non-name attributes, each mapped to its value expression and a similarity template that scores from -1 to 1.
_MATCH_ATTRIBUTES = {
    "appellation": (T.fold("appellation"), _EQUALITY_FEATURE),
    "color": (T.fold("color"), _EQUALITY_FEATURE),
    "alcohol": (N.alcohol_percent("alcool"), "2 * exp(-4 * abs({a} - {b})) - 1"),
    "log_price": (f"ln({UNIT_PRICE})", "2 * exp(-3 * abs({a} - {b})) - 1"),
    "grapes": (
        f"nullif(array_distinct({T.extract_all_groups(T.lower_unaccented('grape'), '[a-z]{4,}', 0)}), array())",
        "2 * array_size(array_intersect({a}, {b})) / least(array_size({a}), array_size({b})) - 1",
    ),
}

_YEAR_PATTERN = r"\b(?:19|20)[0-9]{2}\b"

# Keys without a winery or a name are too ambiguous to group by, so ``loner`` gives such an offer its own profile.
_PROFILE_KEY = (*WINE_KEY, "year", "loner")


def prepare_offers(bottles: DataFrame) -> DataFrame:
    """Return current offers with their keys, ``traits``, a normalized ``title`` and a ``year`` from vintage or name."""
    fields = (
        *KEY_SOURCE_FIELDS,
        "appellation",
        "color",
        "alcool",
        "grape",
        "price",
        "bottle_size",
    )
    excluded_words = T.words("concat_ws(' ', ranking, vintage)")
    derived_cols = named(
        title=f"array_join(array_except({tokenize_name('name')}, {excluded_words}), ' ')",
        year=f"coalesce(vintage_year, int({last(T.extract_all_groups('name_key', _YEAR_PATTERN, 0))}))",
        loner="if(winery_key <> '' AND name_key <> '', NULL, id)",
        traits="struct("
        + ", ".join(
            f"{value} AS {name}" for name, (value, _) in _MATCH_ATTRIBUTES.items()
        )
        + ")",
    )
    return with_wine_keys(get_current_offers(bottles, *fields)).select(
        "id", "website", *WINE_KEY, *derived_cols
    )


def _build_profiles(offers: DataFrame) -> DataFrame:
    """Return one row per profile, identified by its smallest offer id, with the latest non-null value of each trait."""
    latest = ", ".join(
        f"max_by(traits.{name}, nvl2(traits.{name}, id, NULL)) AS {name}"
        for name in _MATCH_ATTRIBUTES
    )
    aggregations = named(
        profile="min(id)",
        offers="count(*)",
        in_several_shops="min(website) <> max(website)",
        complete=f"({HAS_WINE_KEY}) IS TRUE",
        title="max_by(title, (length(title), id))",
        first_traits="min_by(traits, id)",
        traits=f"struct({latest})",
    )
    return offers.groupBy(*_PROFILE_KEY).agg(*aggregations)


def _add_similarity_features(pairs: DataFrame) -> DataFrame:
    """Replace ``traits`` and ``other_traits`` with similarity ``features``; a trait missing on either side scores 0."""
    scores = (
        sql.format(a=f"traits.{name}", b=f"other_traits.{name}")
        for name, (_, sql) in _MATCH_ATTRIBUTES.items()
    )
    values = ", ".join(f"coalesce(nanvl(double({score}), 0), 0)" for score in scores)
    return pairs.withColumn(
        "features", array_to_vector(F.expr(f"array({values})"))
    ).drop("traits", "other_traits")


def _build_labelled_pairs(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build positive and negative pairs from wines with complete keys, holding out a fifth of the wineries."""
    positives = offers.where("complete AND id <> profile").withColumnRenamed(
        "first_traits", "other_traits"
    )
    wines = profiles.where("complete AND in_several_shops").selectExpr(
        *WINE_KEY, "first_traits AS traits"
    )
    numbered = with_row_number(
        wines, ["winery_key", "vintage_year", "name_key"], "place"
    )
    next_wines = numbered.selectExpr(
        "place - 1 AS place", "name_key AS other_name", "traits AS other_traits"
    )
    negatives = numbered.join(next_wines, "place").where("name_key <> other_name")
    cols = ("traits", "other_traits", "pmod(hash(winery_key), 5) > 0 AS training")
    return _add_similarity_features(
        positives.selectExpr(*cols, "1 AS label").union(
            negatives.selectExpr(*cols, "0")
        )
    )


def _train_model(
    examples: DataFrame, output_dir: str
) -> LogisticRegressionModel | None:
    """Train and save a class-balanced model and its held-out report; return None if a class has no training rows."""
    examples, class_counts = materialize_with_metrics(
        examples,
        same="count_if(training AND label = 1)",
        different="count_if(training AND label = 0)",
    )
    if not all(class_counts.values()):
        return None
    weight = f"1D / if(label = 1, {class_counts['same']}, {class_counts['different']}) AS weight"
    estimator = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=1e-3,
        maxIter=15,
        tol=1e-4,
    )
    fitted = estimator.fit(
        examples.where("training").selectExpr("features", "label", weight)
    )
    model = save_and_reload_model(
        examples.sparkSession, fitted, f"{output_dir}/offer_match_model"
    )
    true_positives = "count_if(prediction = 1 AND label = 1)"
    write_report(
        model.transform(examples.where("NOT training")),
        f"{output_dir}/offer_match_report",
        sum(class_counts.values()),
        precision=f"try_divide({true_positives}, count_if(prediction = 1))",
        recall=f"try_divide({true_positives}, count_if(label = 1))",
    )
    return model


def _build_blocking_keys(profiles: DataFrame) -> DataFrame:
    """Explode each profile into blocking keys (``cue``), shared by profiles of the same year that might match.

    ``seeks`` is true if the profile uses the key to probe for matches, and false if it can only be found by it.
    """

    def strip_year(text: str) -> str:
        return f"nullif(trim({T.regex_replace(text, f' ?{_YEAR_PATTERN}')}), '')"

    def build_key(text: str, is_probe: str = "true") -> str:
        return f"struct(nvl2({text}, xxhash64(year, {text}), NULL) AS cue, {is_probe} AS seeks)"

    # Symmetric delete: names one typo apart become equal when the right character is deleted from one or both.
    typo_keys = f"transform(sequence(1, length(full_name) + 1), i -> {build_key('overlay(full_name, space(0), i, 1)')})"
    partial_keys = (
        build_key("if(title = cuvee AND winery_key <> '', NULL, title)"),
        # These keys omit part of the name, so only profiles missing that part probe with them.
        build_key(
            "concat('?/', cuvee, '/', traits.appellation)", is_probe="winery_key = ''"
        ),
        build_key(
            "concat(nullif(winery_key, ''), '/?/', traits.appellation, traits.alcohol)",
            is_probe="cuvee IS NULL",
        ),
    )
    return (
        profiles.withColumns(
            to_columns(cuvee=strip_year("name_key"), title=strip_year("title"))
        )
        .withColumns(to_columns(full_name="concat(nullif(winery_key, ''), ' ', cuvee)"))
        .withColumns(
            to_columns(
                cues=f"concat(coalesce({typo_keys}, array()), array({', '.join(partial_keys)}))"
            )
        )
        .selectExpr("* EXCEPT (cues)", "inline_outer(cues)")
        .where("cue IS NOT NULL")
    )


def _candidates(profiles: DataFrame) -> DataFrame:
    """Return candidate pairs (profile, other) with their traits, where one probes a blocking key of the other.

    If both probe each other, the lower-ranked one is ``profile``, so links point towards a wine's best profile. Skewed
    blocks are salted into tiles on both sides of the join, and the resulting pairs are scored without a shuffle.
    """
    rank = (
        "struct(complete, in_several_shops, offers, ~profile AS seniority) AS standing"
    )
    keys = materialize(
        _build_blocking_keys(profiles)
        .groupBy("cue", "profile")
        .agg(*named(seeks="bool_or(seeks)"))
    )
    block_stats = named(
        members="count(*)",
        sought="bool_or(seeks)",
        tiles=f"ceil(count(*) / {PROFILES_PER_TILE})",
    )
    blocks = (
        keys.groupBy("cue")
        .agg(*block_stats)
        .where("members > 1 AND sought")
        .select("cue", "tiles")
    )
    members = lookup_join(keys, without_broadcast(blocks), ["cue"], "inner")
    members = materialize(
        members.join(profiles.selectExpr("profile", rank, "traits"), "profile")
    )
    salt = "pmod(xxhash64(profile), tiles)"
    all_salts = "explode(sequence(0, tiles - 1))"
    probes = members.where("seeks").selectExpr(
        "*", f"{salt} AS row", f"{all_salts} AS column"
    )
    targets = members.selectExpr(
        "cue", f"{all_salts} AS row", f"{salt} AS column", "struct(*) AS other"
    )
    pairs = probes.join(without_broadcast(targets), ["cue", "row", "column"])
    pairs = pairs.where("other.standing > standing OR NOT other.seeks")
    return pairs.selectExpr(
        "profile", "other.profile AS other", "traits", "other.traits AS other_traits"
    )


def link_offers(
    bottles: DataFrame, output_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Assign a ``wine_id`` to each current offer, saving the model and its held-out report in ``output_dir``."""
    offers = materialize(prepare_offers(bottles))
    profiles = materialize(_build_profiles(offers))
    offers = lookup_join(
        offers,
        profiles.select(*_PROFILE_KEY, "profile", "complete", "first_traits"),
        _PROFILE_KEY,
    )

    if model := _train_model(_build_labelled_pairs(offers, profiles), output_dir):
        scored = model.transform(_add_similarity_features(_candidates(profiles)))
        scored = scored.select(
            "profile", "other", vector_to_array("chances")[1].alias("probability")
        )
        # Keep only the best link per profile, so an ambiguous profile cannot merge two different wines.
        best_links = latest_per_group(scored, ["profile"], ["probability", "other"])
        links = materialize(best_links.where(f"probability >= {min_probability}"))
    else:
        links = profiles.limit(0).selectExpr(
            "profile", "profile AS other", "1D AS probability"
        )

    linked = profiles.select("profile").join(links, "profile", "left")
    members = with_component(
        linked, "profile", links.selectExpr("profile AS a", "other AS b")
    )
    wines = lookup_join(
        members,
        members.groupBy("component").agg(*named(wine_id="min(profile)")),
        ["component"],
    )
    method = "CASE WHEN other IS NOT NULL THEN 'learned' WHEN complete THEN 'exact' ELSE 'partial' END AS method"
    return lookup_join(offers, wines, ["profile"]).selectExpr(
        "id",
        "website",
        "wine_id",
        "if(complete, profile, NULL) AS exact_wine_id",
        method,
        "probability",
    )


@job
def learn_offer_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each current offer to a wine by its exact keys, falling back to a trained model.

    ``method`` is 'learned' if the model linked the offer (see ``probability``), otherwise 'exact' if the offer has all
    three keys, or 'partial' if it is grouped by the keys it has. ``exact_wine_id`` uses the exact keys only.
    """
    return link_offers(
        load(spark, data_dir, "crawled_bottles"), resolve_output_dir(spark, output_dir)
    )
