"""Jobs that predict a bottle's colour and fair price, and a review's star rating.

Each job holds out rows from training, saves its model to ``<name>_model``, and writes held-out metrics for the model
and a naive baseline to ``<name>_report``. With no training rows, it predicts a neutral default and saves no model.
``feature_width`` is the number of feature hashing buckets, which is independent of the size of the data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import numbers as N
from cuverie.functions import text as T
from cuverie.functions.blends import extract_raw_spellings
from cuverie.functions.sql import to_columns, literal, literal_list, named
from cuverie.learning.models import (
    NUM_FEATURES,
    featurize_and_split,
    save_and_reload_model,
    categorical_tokens,
    word_tokens,
    write_report,
)
from cuverie.plans.offers import get_current_offers
from cuverie.plans.wines import LITRES, KEY_SOURCE_FIELDS, with_wine_keys
from cuverie.registry import job
from cuverie.sources.tables import load
from cuverie.workspace import resolve_output_dir

COLORS = ("rouge", "blanc", "rose")

# Hold out every fifth offer for evaluation.
_HOLDOUT_CONDITION = "id % 5 = 0"

# A training price that differs from the initial estimate by this factor or more is treated as a data error.
_PRICE_OUTLIER_FACTOR = 3


def _build_ridge_regression(
    label_col: str, num_examples: int, prior_weight: float, iterations: int
) -> LinearRegression:
    """Build a ridge regression that shrinks each coefficient as if its token had ``prior_weight`` zero-effect rows."""
    return LinearRegression(
        labelCol=label_col,
        regParam=prior_weight / num_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=iterations,
    )


@job
def predict_bottle_color(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_width: int = NUM_FEATURES,
) -> DataFrame:
    """Predict the colour of each unlabelled or held-out offer from its blend, origin and name."""
    base_dir = resolve_output_dir(spark, output_dir)
    colors = f"array({literal_list(COLORS)})"
    grapes = f"array_remove(transform({extract_raw_spellings('grape')}, piece -> {T.fold('piece')}), '')"
    label_index = f"int(nullif(array_position({colors}, replace(lower(color), 'rosé', 'rose')), 0)) - 1"
    offers = (
        get_current_offers(
            load(spark, data_dir, "crawled_bottles"),
            "color",
            "grape",
            "appellation",
            "region",
            "name",
        )
        .withColumns(
            to_columns(code=label_index, grapes=f"coalesce({grapes}, array())")
        )
        .withColumns(to_columns(label=f"get({colors}, code)"))
    )
    tokens = (
        categorical_tokens(
            appellation=T.fold("appellation"),
            region=T.fold("region"),
            lead="get(grapes, 0)",
        ),
        word_tokens("lead", "get(grapes, 0)"),
        word_tokens("grape", "array_join(grapes, ' ')"),
        word_tokens("name", "name"),
    )
    is_train = f"code IS NOT NULL AND NOT {_HOLDOUT_CONDITION}"
    train_df, num_examples, predict_df = featurize_and_split(
        offers, ["id", "code", "label"], is_train, tokens, feature_width
    )
    if not num_examples:
        return predict_df.select(
            "id",
            "label",
            *named(predicted=literal(COLORS[0]), confidence=f"1D / {len(COLORS)}"),
        )

    estimator = LogisticRegression(
        labelCol="code",
        family="multinomial",
        regParam=0.5 / num_examples,
        standardization=False,
        maxIter=25,
    )
    model = save_and_reload_model(
        spark, estimator.fit(train_df), f"{base_dir}/color_model"
    )
    scored = model.transform(predict_df).withColumn(
        "chances", vector_to_array("probability")
    )
    predictions = scored.select(
        "id",
        "label",
        *named(
            predicted=f"{colors}[int(prediction)]",
            confidence="nanvl(array_max(chances), 1)",
        ),
    )
    majority_label = train_df.selectExpr("mode(label, true)").first()[0]
    write_report(
        predictions.where("label IS NOT NULL"),
        f"{base_dir}/color_report",
        num_examples,
        accuracy="avg(int(predicted = label))",
        baseline_accuracy=f"avg(int(label = {literal(majority_label)}))",
    )
    return predictions


@job
def predict_bottle_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_width: int = NUM_FEATURES,
) -> DataFrame:
    """Predict a fair price for each unpriced or held-out offer from its description.

    Features have a multiplicative effect on price, so the model is linear in log price. It is fitted twice: the second
    fit down-weights the outliers found by the first, such as prices with a missing decimal comma.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    feature_cols = (*KEY_SOURCE_FIELDS, "appellation", "region", "color", "bottle_size")
    offers = (
        with_wine_keys(
            get_current_offers(
                load(spark, data_dir, "crawled_bottles"), *feature_cols, "price"
            )
        )
        .withColumns(to_columns(price=N.price_eur("price"), litres=LITRES))
        .withColumns(to_columns(log_price="ln(price)"))
    )
    attribute_tokens = categorical_tokens(
        **{
            name: T.fold(name) for name in ("appellation", "region", "ranking", "color")
        },
        shop="website",
        litres="litres",
        vintage="vintage",
        era="vintage_year div 5",
        winery="nullif(winery_key, '')",
        cuvee="concat(nullif(winery_key, ''), '/', name_key)",
    )
    tokens = (attribute_tokens, word_tokens("name", "concat_ws(' ', winery, name)"))
    is_train = f"(price < double('inf')) IS TRUE AND NOT {_HOLDOUT_CONDITION}"
    train_df, num_examples, predict_df = featurize_and_split(
        offers, ["id", "price", "log_price"], is_train, tokens, feature_width
    )
    if not num_examples:
        return predict_df.selectExpr("id", "price", "1D AS predicted")

    initial_model = _build_ridge_regression(
        "log_price", num_examples, prior_weight=1.0, iterations=10
    ).fit(train_df)
    weight = f"if(abs(log_price - prediction) < ln({_PRICE_OUTLIER_FACTOR}), 1, 1e-3) AS trust"
    reweighted = initial_model.transform(train_df).selectExpr(
        "log_price", "features", weight
    )
    estimator = _build_ridge_regression(
        "log_price", num_examples, prior_weight=1.0, iterations=20
    ).setWeightCol("trust")
    model = save_and_reload_model(
        spark, estimator.fit(reweighted), f"{base_dir}/price_model"
    )
    low, median, high = train_df.selectExpr(
        "min(price)", "percentile_approx(price, 0.5)", "max(price)"
    ).first()
    predictions = model.transform(predict_df).selectExpr(
        "id", "price", f"greatest({low}D, least(exp(prediction), {high}D)) AS predicted"
    )
    write_report(
        predictions.where("price IS NOT NULL"),
        f"{base_dir}/price_report",
        num_examples,
        mean_log_error="avg(abs(ln(predicted / price)))",
        baseline_error=f"avg(abs(ln({median}D / price)))",
    )
    return predictions


@job
def predict_review_stars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_before: str = "2024-01-01",
    feature_width: int = NUM_FEATURES,
) -> DataFrame:
    """Predict newer app reviews' ratings from their text, training on those posted before ``trained_before`` (UTC)."""
    base_dir = resolve_output_dir(spark, output_dir)
    keep_cols = ("app_id", "posted_at", "title", "review", "rating")
    reviews = load(spark, data_dir, "app_reviews").select(*keep_cols).distinct()
    reviews = reviews.withColumns(to_columns(words=word_tokens("review", "review")))
    # Bigrams keep a negation together with the word it negates.
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    tokens = (word_tokens("title", "title"), "words", bigrams)
    is_train = f"posted_at < timestamp({literal(trained_before + ' 00:00:00Z')})"
    train_df, num_examples, predict_df = featurize_and_split(
        reviews, keep_cols, is_train, tokens, feature_width
    )
    if not num_examples:
        return predict_df.selectExpr(*keep_cols, "3D AS predicted")

    estimator = _build_ridge_regression(
        "rating", num_examples, prior_weight=10.0, iterations=20
    )
    model = save_and_reload_model(
        spark, estimator.fit(train_df), f"{base_dir}/stars_model"
    )
    predictions = model.transform(predict_df).selectExpr(
        *keep_cols, "greatest(1D, least(prediction, 5D)) AS predicted"
    )
    mean_rating = train_df.selectExpr("avg(rating)").first()[0]
    write_report(
        predictions,
        f"{base_dir}/stars_report",
        num_examples,
        mean_squared_error="avg(pow(predicted - rating, 2))",
        baseline_error=f"avg(pow({mean_rating}D - rating, 2))",
    )
    return predictions
