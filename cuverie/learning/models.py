"""Shared helpers for the supervised jobs: feature hashing, model persistence and evaluation reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from cuverie.folders import FULL_LOAD_TAG, Folder
from cuverie.functions import text as T
from cuverie.functions.sql import named
from cuverie.sinks.tables import publish
from cuverie.workspace import materialize_with_count, materialize

# Colliding tokens share a weight, so use a larger value for jobs with far more distinct tokens than this.
NUM_FEATURES = 1 << 17


class DatasetSplit(NamedTuple):
    """The training rows, their count, and the remaining rows to score."""

    training: DataFrame
    examples: int
    others: DataFrame


def categorical_tokens(**values: str) -> str:
    """Return SQL for an array with one token per non-null value, such as ``region=jura``."""
    return (
        "array_compact(array("
        + ", ".join(f"concat('{name}=', {sql})" for name, sql in values.items())
        + "))"
    )


def word_tokens(prefix: str, text: str) -> str:
    """Return SQL for an array with one prefixed token per word of the text."""
    return f"coalesce(transform({T.words(text)}, word -> concat('{prefix}~', word)), array())"


def featurize_and_split(
    df: DataFrame,
    keep_cols: Sequence[str],
    train_condition: str,
    tokens: Sequence[str],
    num_features: int,
) -> DatasetSplit:
    """Select ``keep_cols``, add a ``features`` vector built from the token arrays, and split on ``train_condition``.

    Tokens are hashed into ``num_features`` buckets, so no vocabulary has to be built or broadcast.
    """
    tokenized = materialize(
        df.select(
            *keep_cols,
            *named(training=train_condition, tokens=f"concat({', '.join(tokens)})"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    featurized = hashing_tf.transform(tokenized).drop("tokens")
    return DatasetSplit(
        *materialize_with_count(featurized.where("training")),
        featurized.where("NOT training"),
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the latest model version saved at ``path``."""
    return model_class.load(Folder(spark, path).loads()[-1].path)


def save_and_reload_model(spark: SparkSession, model: Model, path: str) -> Model:
    """Save the model as the latest version at ``path`` and reload it, so predictions come from the persisted model."""
    with Folder(spark, path).new_load(FULL_LOAD_TAG) as staging:
        model.save(staging)
    return load_model(spark, type(model), path)


def write_report(
    held_out: DataFrame, path: str, num_examples: int, **metrics: str
) -> None:
    """Write a single row of metrics aggregated over the held-out rows."""
    publish(
        held_out.agg(
            *named(
                training_rows=f"{num_examples}L", held_out_rows="count(*)", **metrics
            )
        ),
        path,
    )
