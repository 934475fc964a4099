"""Test the approximate aggregation jobs against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cuverie.plans.sketches import approx_frequent_spellings
from tests.brute_force.basics import group_by, price, values
from tests.brute_force.bottles import lowercase_fields, normalize_missing_values
from tests.brute_force.grapes import extract_spellings
from tests.comparing import collect_as_dicts
from tests.odd_tables import write_tables

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["larger", "odd", "empty"])


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("job", ["approx_catalogue_counts"])
def test_distinct_counts(job, data, result, inputs):
    rows = lowercase_fields(
        normalize_missing_values(inputs[data].crawled_bottles), "winery", "grape"
    )
    groups = {
        (False, shop): group for shop, group in group_by(rows, "website").items()
    } | {(True, None): rows}
    assert len(result(job, data)) == len(groups)
    for row in result(job, data):
        group = groups[row["overall"], row["website"]]
        assert row["raw_rows"] == len(group)
        for estimate_col, source_col in {
            "urls": "url",
            "wineries": "winery",
            "blends": "grape",
        }.items():
            assert row[estimate_col] == pytest.approx(
                len(set(values(group, source_col))), rel=0.05, abs=2
            )


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("job", ["approx_price_quantiles"])
def test_quantiles(job, data, result, inputs):
    rows = [
        row
        for row in lowercase_fields(
            normalize_missing_values(inputs[data].crawled_bottles), "color"
        )
        if price(row["price"])
    ]
    groups = group_by(rows, "website", "color")
    assert len(result(job, data)) == len(groups)
    for row in result(job, data):
        prices = sorted(
            map(price, values(groups[row["website"], row["color"]], "price"))
        )
        assert row["prices"] == len(prices)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}"]
            tolerance = 0.005 * len(prices) + 1
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(prices)
                <= max_rank + tolerance
            )


def assert_frequent_spellings(actual, bottles):
    exact_counts = Counter(
        spelling.lower() for row in bottles for spelling in extract_spellings(row)
    )
    total = exact_counts.total()
    assert {
        spelling for spelling, count in exact_counts.items() if count >= 0.005 * total
    } <= set(values(actual, "spelling"))
    for row in actual:
        assert (
            row["total_uses"] == total
            and exact_counts[row["spelling"]] >= 0.004 * total
        )
        assert row["uses"] == pytest.approx(
            exact_counts[row["spelling"]], abs=0.001 * total
        )


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("job", ["approx_frequent_spellings"])
def test_frequent_spellings(job, data, result, inputs):
    assert_frequent_spellings(result(job, data), inputs[data].crawled_bottles)


def test_frequent_spellings_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rare_spellings = [
        str(number).translate(str.maketrans("0123456789", "abcdefghij"))
        for number in range(60_000)
    ]
    blends = ["Merlot"] * 310 + rare_spellings + ["Syrah"] * 240 + ["GAMAY"] * 900
    bottles = [{"id": index, "grape": blend} for index, blend in enumerate(blends)]
    actual = collect_as_dicts(
        approx_frequent_spellings(
            spark, write_tables(tmp_path, crawled_bottles=bottles)
        )
    )
    assert sorted(values(actual, "spelling")) == ["gamay", "merlot"]
    assert_frequent_spellings(actual, bottles)
