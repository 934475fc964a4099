"""Find typical blend styles by clustering bottles on their grape proportions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuverie.functions.sql import named
from cuverie.operators.groups import lookup_join, without_broadcast
from cuverie.operators.ordered import with_row_number
from cuverie.plans.blends import resolve_blends
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.registry import job
from cuverie.schemas import record
from cuverie.sinks.tables import publish
from cuverie.sources.tables import load
from cuverie.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)

# Accept a clustering whose cost is at most this fraction of the cost of a single cluster.
_MIN_COVERAGE = 0.9

# Each retry uses more k-means|| initialization steps.
_KMEANS_INIT_STEPS = (2, 5, 12)


def compute_blend_proportions(blends: DataFrame) -> DataFrame:
    """Return the bottles with all shares known, each with a ``mix`` of (grape, part) entries that sum to 1."""
    totals = blends.selectExpr(
        "id",
        "grapes",
        "aggregate(grapes, 0D, (total, held) -> total + held.share) AS total",
    )
    mix = "array_sort(transform(grapes, held -> struct(held.grape AS grape, held.share / total AS part)))"
    return totals.where("total > 0 AND total < double('inf')").selectExpr(
        "id", f"{mix} AS mix"
    )


def vectorize_mixes(mixes: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector with one dimension per grape."""
    grape_index, size = materialize_with_count(
        with_row_number(
            mixes.selectExpr("explode(mix.grape) AS grape").distinct(),
            ["grape"],
            "axis",
        )
    )
    indexed = lookup_join(
        mixes.selectExpr("*", "inline(mix)"), without_broadcast(grape_index), ["grape"]
    )
    entries = "sort_array(collect_list(struct(axis - 1 AS axis, part)))"
    grouped = indexed.groupBy(*mixes.columns).agg(*named(cells=entries))
    # Spark has no built-in function to create a sparse vector, but it can parse one from VectorUDT's JSON form.
    udt_struct = f"named_struct('type', 0, 'size', {size}, 'indices', cells.axis, 'values', cells.part)"
    vector = F.from_json(
        F.expr(f"to_json(named_struct('features', {udt_struct}))"),
        record(features=VectorUDT()),
    )
    return grouped.withColumn("features", vector["features"]).drop("cells")


def assign_styles(mixes: DataFrame, styles: int) -> DataFrame:
    """Assign a ``style`` to each distinct mix using k-means weighted by ``bottles``.

    Spark ignores weights when choosing initial centroids, so frequent mixes are first split into rows of roughly the
    mean weight. If the cost is still too high, the fit is retried with more initialization steps and the best is kept.
    """
    sum_squares = "sum(bottles * aggregate(mix, 0D, (total, held) -> total + held.part * held.part))"
    mixes, stats = materialize_with_metrics(
        mixes, kinds="count(*)", bottles="sum(bottles)", squares=sum_squares
    )
    if stats["kinds"] < 2 or styles < 2:
        return mixes.selectExpr("*", "0 AS style")
    amounts = (
        mixes.selectExpr("inline(mix)", "bottles")
        .groupBy("grape")
        .agg(*named(amount="sum(part * bottles)"))
    )
    single_cluster_cost = (
        stats["squares"]
        - amounts.selectExpr("sum(amount * amount)").first()[0] / stats["bottles"]
    )

    points = materialize(vectorize_mixes(mixes))
    copies = f"ceil(bottles * {stats['kinds'] / stats['bottles']}D)"
    replicated = points.selectExpr(
        "features", f"bottles / {copies} AS weight", f"explode(sequence(1, {copies}))"
    )
    kmeans = KMeans(
        k=styles, weightCol="weight", predictionCol="style", maxIter=100, tol=1e-4
    )
    models = []
    for init_steps in _KMEANS_INIT_STEPS:
        models.append(
            kmeans.setInitSteps(init_steps).setSeed(init_steps).fit(replicated)
        )
        if models[-1].summary.trainingCost <= _MIN_COVERAGE * single_cluster_cost:
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


@job
def cluster_blend_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, styles: int = 12
) -> DataFrame:
    """Return the style of each bottle with a complete blend, and its squared distance from that style's centroid.

    Cluster sizes and centroids are written to ``blend_styles``, one row per style and grape.
    """
    matcher = build_grape_matcher(load(spark, data_dir, "business_grape"))
    bottles = materialize(
        compute_blend_proportions(
            resolve_blends(
                load(spark, data_dir, "crawled_bottles", spread=True), matcher
            )
        )
    )
    mixes = materialize(
        assign_styles(bottles.groupBy("mix").agg(*named(bottles="count(*)")), styles)
    )

    parts = mixes.selectExpr("mix", "style", "bottles", "inline(mix)")
    sizes = mixes.groupBy("style").agg(*named(bottles="sum(bottles)"))
    amounts = parts.groupBy("style", "grape").agg(*named(amount="sum(part * bottles)"))
    centroids = lookup_join(amounts, sizes, ["style"]).selectExpr(
        "style", "bottles", "grape", "amount / bottles AS mean_part"
    )
    centroids = publish(
        centroids, f"{resolve_output_dir(spark, output_dir)}/blend_styles"
    ).drop("bottles")

    # |x - m|^2 = |m|^2 + sum(x * (x - 2 * m)), summing only over the grapes present in the mix.
    squared_norms = centroids.groupBy("style").agg(
        *named(squared_length="sum(mean_part * mean_part)")
    )
    by_mix = lookup_join(parts, centroids, ["style", "grape"]).groupBy("mix", "style")
    distances = lookup_join(
        by_mix.agg(*named(excess="sum(part * (part - 2 * mean_part))")),
        squared_norms,
        ["style"],
    )
    return lookup_join(bottles, distances, ["mix"]).selectExpr(
        "id", "style", "greatest(squared_length + excess, 0D) AS distance"
    )
