"""Test similar-wine recommendations against a brute-force ranking of all pairs."""

import random
import re

import pytest

from cuverie.plans.alternatives import find_closest_wines
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.brute_force.basics import group_by, mean, values
from tests.comparing import collect_as_dicts


def assert_near_optimal(rows, wines, exact=False):
    """Compare ``rows`` with the true top five. ``wines`` maps wine ID to (winery, blend ID, shares by grape)."""
    recommendations = group_by(rows, "wine_id")
    within_tolerance = []
    assert set(recommendations) <= set(wines)
    for wine_id, (winery, blend_id, blend) in wines.items():
        overlaps = {
            other_id: overlap
            for other_id, (other_winery, _, other_blend) in wines.items()
            if other_winery != winery
            and (
                overlap := sum(
                    min(blend[grape], other_blend[grape])
                    for grape in blend.keys() & other_blend
                )
            )
        }
        ranked_rows, top_overlaps = (
            sorted(recommendations[wine_id], key=lambda row: row["place"]),
            sorted(overlaps.values(), reverse=True)[:5],
        )
        assert [(row["place"], row["blend_id"]) for row in ranked_rows] == [
            (n + 1, blend_id) for n in range(len(top_overlaps))
        ]
        actual_overlaps = sorted(
            (overlaps[other_id] for other_id in set(values(ranked_rows, "similar_id"))),
            reverse=True,
        )
        assert values(ranked_rows, "overlap") == pytest.approx(actual_overlaps)
        assert not exact or actual_overlaps == pytest.approx(top_overlaps)
        within_tolerance += [
            overlap >= optimal - 5
            for overlap, optimal in zip(actual_overlaps, top_overlaps)
        ]
    assert not within_tolerance or mean(within_tolerance) >= 0.98


@pytest.mark.parametrize("data", ["larger", "odd", "empty"])
def test_similar_wines_job_is_near_optimal(data, result, inputs):
    shares = group_by(
        REFERENCE_IMPLEMENTATIONS["bottle_grape_shares"](inputs[data]), "id"
    )
    complete_blend_ids = {
        row["id"]
        for row in REFERENCE_IMPLEMENTATIONS["blend_total_check"](inputs[data])
        if row["verdict"] == "ok"
    }
    wines = {
        row["wine_id"]: (
            row["winery_key"],
            row["id"],
            {share_row["grape"]: share_row["share"] for share_row in shares[row["id"]]},
        )
        for row in sorted(
            REFERENCE_IMPLEMENTATIONS["match_offers_across_shops"](inputs[data]),
            key=lambda row: row["id"],
        )
        if row["id"] in complete_blend_ids and row["id"] in shares
    }
    assert_near_optimal(result("similar_wines", data), wines)


@pytest.mark.parametrize("exact", [False, True])
def test_handles_random_blends_with_skewed_winery_distribution(exact, spark):
    rng, wines = random.Random(1), {}
    for wine_id in range(900):
        weights = {
            f"g{int(rng.expovariate(0.25))}": rng.random()
            for _ in range(1 + wine_id % 8)
        }
        blend = {
            grape: round(100 * weight / sum(weights.values()), 1) or 0.1
            for grape, weight in weights.items()
        }
        wines[wine_id] = (
            "large" if wine_id % 3 == 0 else f"w{wine_id // 4}",
            -wine_id,
            blend,
        )
    wines |= {
        900: ("large", 0, {"rare": 100.0}),
        901: ("large", 0, {"rare": 100.0}),
        902: ("w", 0, {"rare": 100.0}),
    }
    rows = [
        (wine_id, *rest, sorted(zip(blend.values(), blend), reverse=True))
        for wine_id, (*rest, blend) in wines.items()
    ]
    schema = "wine_id long, winery_key string, blend_id long, blend array<struct<share: double, grape: string>>"
    assert_near_optimal(
        collect_as_dicts(
            find_closest_wines(spark.createDataFrame(rows, schema), exact=exact)
        ),
        wines,
        exact,
    )


def test_ranks_candidates_within_blend_row_and_breaks_ties_by_lowest_id(spark, plan_of):
    # The first winery has more top matches than a bucket retains, and every wine appears in multiple buckets.
    wines = {
        wine_id: ("large", wine_id, {"a": 60.0, "b": 40.0}) for wine_id in range(12)
    }
    wines |= {
        wine_id: (
            f"w{wine_id}",
            wine_id,
            {"a": 55.0 + wine_id // 2, "b": 45.0 - wine_id // 2},
        )
        for wine_id in range(12, 18)
    }
    rows = [
        (wine_id, *rest, sorted(zip(blend.values(), blend), reverse=True))
        for wine_id, (*rest, blend) in wines.items()
    ]
    schema = "wine_id long, winery_key string, blend_id long, blend array<struct<share: double, grape: string>>"
    closest_df = find_closest_wines(spark.createDataFrame(rows, schema))
    assert not re.search(r"(Sort|Window) .*(overlap|distance)", plan_of(closest_df))
    actual = sorted(collect_as_dicts(closest_df), key=lambda row: row["place"])
    assert_near_optimal(actual, wines, exact=True)
    recommendations = {
        wine_id: values(ranked_rows, "similar_id")
        for wine_id, ranked_rows in group_by(actual, "wine_id").items()
    }
    assert (recommendations[11], recommendations[12]) == (
        [12, 13, 14, 15, 16],
        [13, 0, 1, 2, 3],
    )
