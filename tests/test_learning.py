"""Tests for the machine learning jobs, evaluated on held-out data."""

import math
import random
import statistics
from collections import Counter

import pytest

from cuverie.learning import locators, models, offer_matches, predictions, styles
from cuverie.operators.extraction import extract
from cuverie.registry import all_jobs
from cuverie.sources.tables import load
from tests.brute_force.basics import (
    most_common_value,
    group_by,
    lower,
    mean,
    price,
    values,
)
from tests.brute_force.bottles import offers
from tests.brute_force.grapes import bottle_grape_shares
from tests.comparing import collect_as_dicts, stored_rows
from tests.odd_tables import captures, write_tables

LEARNING_JOBS = [
    name
    for name, function in all_jobs().items()
    if function.__module__.startswith("cuverie.learning")
]


@pytest.mark.parametrize("job", LEARNING_JOBS)
@pytest.mark.parametrize("data", ["odd", "empty"])
def test_jobs_handle_edge_cases_and_empty_input(job, data, result):
    rows = result(job, data)
    assert not rows or data == "odd"
    for row in rows:
        assert row.get("predicted", "") is not None
        assert all(
            math.isfinite(value) for value in row.values() if isinstance(value, float)
        )


def split_offers(tables, get_label):
    """Return the training labels and an id-to-label mapping for the held-out and unlabeled offers."""
    labels = {row["id"]: get_label(row) for row in offers(tables)}
    held_out = {
        offer_id: label
        for offer_id, label in labels.items()
        if label is None or offer_id % 5 == 0
    }
    return [
        label for offer_id, label in labels.items() if offer_id not in held_out
    ], held_out


def test_color_model_beats_majority_class_baseline(spark, folders, inputs, tmp_path):
    color_labels = {"rouge": "rouge", "blanc": "blanc", "rose": "rose", "rosé": "rose"}
    train_labels, held_out = split_offers(
        inputs["larger"], lambda row: color_labels.get(lower(row["color"]))
    )
    rows = collect_as_dicts(
        predictions.predict_bottle_color(spark, folders["larger"], str(tmp_path))
    )
    assert {row["id"]: row["label"] for row in rows} == held_out
    assert all(
        row["predicted"] in predictions.COLORS and 0 <= row["confidence"] <= 1
        for row in rows
    )
    labeled_rows = [row for row in rows if row["label"]]
    majority_class = most_common_value(train_labels)
    error_rate = mean([row["label"] != row["predicted"] for row in labeled_rows])
    assert error_rate <= 0.5 * mean(
        [row["label"] != majority_class for row in labeled_rows]
    )
    assert stored_rows(tmp_path / "color_report")[0]["accuracy"] == pytest.approx(
        1 - error_rate
    )


def test_price_model_beats_median_baseline(spark, folders, inputs, tmp_path):
    train_labels, held_out = split_offers(
        inputs["larger"], lambda row: price(row["price"])
    )
    rows = collect_as_dicts(
        predictions.predict_bottle_price(spark, folders["larger"], str(tmp_path))
    )
    assert {row["id"]: row["price"] for row in rows} == held_out
    labeled_rows = [row for row in rows if row["price"]]
    median_price = statistics.median(train_labels)
    mean_log_error = mean(
        [abs(math.log(row["predicted"] / row["price"])) for row in labeled_rows]
    )
    assert mean_log_error <= 0.7 * mean(
        [abs(math.log(median_price / row["price"])) for row in labeled_rows]
    )
    assert stored_rows(tmp_path / "price_report")[0]["mean_log_error"] == pytest.approx(
        mean_log_error
    )


def test_held_out_prices_do_not_leak_into_training(spark, inputs, result, tmp_path):
    altered = [
        row | {"price": "999"} if row["id"] % 5 == 0 else row
        for row in inputs["odd"].crawled_bottles
    ]
    rows = collect_as_dicts(
        predictions.predict_bottle_price(
            spark, write_tables(tmp_path, crawled_bottles=altered)
        )
    )
    original = {
        row["id"]: row["predicted"] for row in result("predict_bottle_price", "odd")
    }
    assert {row["id"]: row["predicted"] for row in rows} == pytest.approx(original)


def test_star_rating_model_beats_mean_baseline(spark, folders, inputs, tmp_path):
    reviews = [
        group[0]
        for group in group_by(
            inputs["larger"].app_reviews,
            "app_id",
            "posted_at",
            "title",
            "review",
            "rating",
        ).values()
    ]
    train_labels = [row["rating"] for row in reviews if row["posted_at"].year < 2024]
    rows = collect_as_dicts(
        predictions.predict_review_stars(spark, folders["larger"], str(tmp_path))
    )
    assert len(rows) == len(reviews) - len(train_labels)
    assert all(1 <= row["predicted"] <= 5 for row in rows)
    mse = mean([(row["predicted"] - row["rating"]) ** 2 for row in rows])
    assert mse <= 0.5 * mean(
        [(mean(train_labels) - row["rating"]) ** 2 for row in rows]
    )
    assert stored_rows(tmp_path / "stars_report")[0][
        "mean_squared_error"
    ] == pytest.approx(mse)


def centre(vectors):
    return {
        grape: total / len(vectors)
        for grape, total in sum(map(Counter, vectors), Counter()).items()
    }


def distance(a, b):
    return sum((a.get(grape, 0) - b.get(grape, 0)) ** 2 for grape in {*a, *b})


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_blend_clustering_converges_and_reduces_variance(
    data, spark, folders, inputs, tmp_path
):
    vectors = {
        bottle_id: {
            row["grape"]: row["share"] / sum(values(rows, "share")) for row in rows
        }
        for bottle_id, rows in group_by(bottle_grape_shares(inputs[data]), "id").items()
        if len(values(rows, "share")) == len(rows) and sum(values(rows, "share")) > 0
    }
    rows = collect_as_dicts(
        styles.cluster_blend_styles(spark, folders[data], str(tmp_path))
    )
    assert sorted(values(rows, "id")) == sorted(vectors)
    centroids = {
        style: centre([vectors[row["id"]] for row in group])
        for style, group in group_by(rows, "style").items()
    }
    assert set(centroids) <= set(range(12))
    distances = [
        {
            style: distance(vectors[row["id"]], centroid)
            for style, centroid in centroids.items()
        }
        for row in rows
    ]
    assert values(rows, "distance") == pytest.approx(
        [by_style[row["style"]] for row, by_style in zip(rows, distances)], abs=1e-9
    )
    assert (
        mean(
            [
                row["distance"] <= min(by_style.values()) + 1e-9
                for row, by_style in zip(rows, distances)
            ]
        )
        >= 0.95
    )
    global_centroid = centre(list(vectors.values()))
    assert sum(values(rows, "distance")) <= 0.9 * sum(
        distance(vector, global_centroid) for vector in vectors.values()
    )
    assert {
        row["style"]: row["bottles"] for row in stored_rows(tmp_path / "blend_styles")
    } == Counter(values(rows, "style"))


@pytest.mark.parametrize("grapes", [280, 3000])
def test_clustering_is_robust_to_long_tail_of_rare_blends(spark, grapes):
    rows = [([(f"grape {i}", 1.0)], 201 if i < 6 else 1) for i in range(grapes)]
    mixes_df = spark.createDataFrame(
        rows, "mix array<struct<grape: string, part: double>>, bottles long"
    )
    assert sorted(
        row.features.indices[0] for row in styles.vectorize_mixes(mixes_df).collect()
    ) == list(range(grapes))
    clusters = [
        values(group, "bottles")
        for group in group_by(
            collect_as_dicts(styles.assign_styles(mixes_df, 12)), "style"
        ).values()
    ]

    def centroid_squared_norm(counts):
        return sum(count**2 for count in counts) / sum(counts) ** 2

    inertia = sum(
        sum(counts) * (1 - centroid_squared_norm(counts)) for counts in clusters
    )
    assert inertia <= 0.9 * (grapes + 1200) * (
        1 - centroid_squared_norm([bottles for _, bottles in rows])
    )
    sq_norms = list(map(centroid_squared_norm, clusters))
    converged_counts = (
        n
        for counts, sq_norm in zip(clusters, sq_norms)
        for n in counts
        if sq_norm - 2 * n / sum(counts) <= min(sq_norms)
    )
    assert sum(converged_counts) >= 0.95 * (grapes + 1200)


def test_feature_dimension_is_independent_of_input_size(spark):
    for size in (3, 40_000):
        split = models.featurize_and_split(
            spark.range(size),
            ["id"],
            "true",
            ["array(string(id))"],
            models.NUM_FEATURES,
        )
        assert split.training.first().features.size == models.NUM_FEATURES


def make_synthetic_wines(count):
    """Generate synthetic wine records, five per winery."""
    rng = random.Random(8)

    def random_word():
        return "".join(
            rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(4)
        ).title()

    wineries, appellations, grapes = (
        [random_word() for _ in range(size)] for size in (count // 5, 25, 25)
    )
    return [
        {
            "winery": f"Domaine {wineries[i // 5]}",
            "name": f"Cuvée {random_word()}",
            "vintage": rng.choice(["2015", "2016"]),
            "appellation": rng.choice(appellations),
            "color": rng.choice(["Rouge", "Blanc"]),
            "alcool": str(rng.randrange(22, 31) / 2),
            "grape": ", ".join(rng.sample(grapes, 2)),
            "price": str(rng.randrange(8, 200)),
        }
        for i in range(count)
    ]


def test_offers_with_corrupted_keys_match_correct_wine(spark, tmp_path):
    corruptions = [
        lambda wine: {"winery": wine["winery"][:-3] + wine["winery"][-2:]},
        lambda wine: {"winery": None},
        lambda wine: {"winery": "NULL", "name": f"{wine['winery']} {wine['name']}"},
        lambda wine: {"name": wine["name"][:-3] + wine["name"][-2:]},
        lambda wine: {"name": None},
        lambda wine: {
            "vintage": None,
            "name": f"{wine['winery']} {wine['name']} {wine['vintage']}",
        },
    ]
    wines, rows = make_synthetic_wines(300), []
    for i, wine in enumerate(wines):
        shop_overrides = {
            "a": {},
            "b": {"name": f"{wine['winery']} {wine['name']} {wine['vintage']}"},
            "c": corruptions[i % 6](wine),
        }
        rows += [
            wine | overrides | {"website": shop, "url": str(i)}
            for shop, overrides in shop_overrides.items()
        ]
    data_dir = write_tables(
        tmp_path / "in", crawled_bottles=[row | {"id": n} for n, row in enumerate(rows)]
    )
    matches = collect_as_dicts(
        offer_matches.learn_offer_matches(spark, data_dir, str(tmp_path))
    )
    assert len(matches) == len(rows)
    assert not [row for row in matches if row["wine_id"] // 3 != row["id"] // 3]
    for corruption_index in range(len(corruptions)):
        corrupted_rows = [
            row
            for row in matches
            if row["website"] == "c" and row["id"] // 3 % 6 == corruption_index
        ]
        assert (
            mean([row["wine_id"] == row["id"] - 2 for row in corrupted_rows]) >= 0.95
        ), corruption_index
    (report,) = stored_rows(tmp_path / "offer_match_report")
    assert min(report["precision"], report["recall"]) >= 0.95


@pytest.mark.parametrize("profiles_per_tile", [512, 1])
def test_offers_match_when_another_wine_ranks_first_for_their_blocking_key(
    spark, tmp_path, monkeypatch, profiles_per_tile
):
    monkeypatch.setattr(offer_matches, "PROFILES_PER_TILE", profiles_per_tile)
    wines = make_synthetic_wines(100)
    rows = [
        wine | {"website": shop, "url": str(i)}
        for i, wine in enumerate(wines)
        for shop in "ab"
    ]
    overrides = {
        "appellation": "Elsewhere",
        "color": "Rosé",
        "alcool": "9",
        "grape": "Unheard",
        "price": "900",
    }
    # The three names differ only in the last letter, so the wine sold in two shops ranks first for their only shared blocking key.
    rows += [
        wines[0]
        | overrides
        | {"name": wines[0]["name"][:-1] + suffix, "website": "c", "url": suffix}
        for suffix in "xz"
    ]
    data_dir = write_tables(
        tmp_path / "in", crawled_bottles=[row | {"id": n} for n, row in enumerate(rows)]
    )
    wine_ids = {
        row["id"]: row["wine_id"]
        for row in collect_as_dicts(offer_matches.learn_offer_matches(spark, data_dir))
    }
    assert [wine_ids[offer_id] for offer_id in (0, 200, 201)] == [0, 200, 200]


def test_learned_locators_generalize_to_unseen_pages(spark, tmp_path):
    rng = random.Random(9)
    wines = make_synthetic_wines(60)

    def render_page(wine):
        attributes = rng.sample(
            [
                ("Robe", wine["color"]),
                ("Année", wine["vintage"]),
                ("AOC", wine["appellation"]),
            ],
            3,
        )
        return (
            f"<h2>Promotions</h2><div class='fiche'><h2>{wine['name']}</h2>"
            f"<meta itemprop=brand content='{wine['winery']}'>"
            f"<table>{''.join(f'<tr><th>{label}<td>{value}' for label, value in attributes)}</table></div>"
        )

    data_dir = write_tables(
        tmp_path,
        product_pages=captures(
            [("new", str(i), render_page(wine)) for i, wine in enumerate(wines)]
        ),
        crawled_bottles=[
            wine | {"id": n, "website": "new", "url": str(n)}
            for n, wine in enumerate(wines[:40])
        ],
    )
    profile = locators.build_profile(
        locators.learn_page_locators(spark, data_dir), "new"
    )
    assert {field.name for field in profile} == {
        "name",
        "winery",
        "color",
        "vintage",
        "appellation",
    }
    for row in collect_as_dicts(
        extract(load(spark, data_dir, "product_pages"), profile)
    ):
        assert all(
            row[field.name] == wines[int(row["url"])][field.name] for field in profile
        )
