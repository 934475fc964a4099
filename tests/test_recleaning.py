"""Compare recleaning an existing table with a fresh load, using synthetic bottles and grapes."""

import pytest

from cuverie.plans.cleaning import SHOPS, Cleaner
from cuverie.plans.recleaning import reclean
from tests.brute_force.basics import InMemoryTables, only, values
from tests.brute_force.catalogue import diff_cleaned_rows, cleaned_rows_by_raw_id
from tests.comparing import assert_same_rows, collect_as_dicts, stored_rows
from tests.odd_tables import write_table, write_tables
from tests.stopping import stopping_before_publishing

BLENDS = ["100% Merlot", "60% Shiraz 40% Merlot", "Tannat", "Gamay", None]
RAW_ROWS = [
    {"id": 10 + index, "website": "auction", "name": "Lot", "grape": blend}
    for index, blend in enumerate(BLENDS)
]
RAW_ROWS += [
    {"id": 20, "website": "boutique", "grape": "Shiraz"},
    {"id": 21, "website": "market", "grape": "Shiraz"},
]

# Grape names mapped to their variants. Each vocabulary has one name that pushes a blend over the length limit.
OLD_VOCABULARY = {"Merlot": None, "Shiraz": None, "Tannat": None, "g" * 401: "Gamay"}
NEW_VOCABULARY = {"Merlot": None, "Syrah": "Shiraz", "t" * 401: "Tannat", "Gamay": None}


@pytest.fixture
def before_and_after(tmp_path):
    def build_tables(name, vocabulary):
        entries = [
            {"id": n, "name": g, "variants": v, "verified": True}
            for n, (g, v) in enumerate(vocabulary.items())
        ]
        return InMemoryTables(
            write_tables(
                tmp_path / name, crawled_bottles=RAW_ROWS, business_grape=entries
            )
        )

    return build_tables("before", OLD_VOCABULARY), build_tables("after", NEW_VOCABULARY)


@pytest.mark.parametrize("stops", [[], ["cleaned", "cleaned_quarantine", "cleaned"]])
def test_reclean_matches_fresh_load_and_preserves_ids(
    stops, spark, before_and_after, tmp_path
):
    before, after = before_and_after
    raw_path = f"{before.folder}/crawled_bottles.parquet"
    cleaned_path = str(tmp_path / "cleaned")
    vocabulary_path = f"{after.folder}/business_grape.parquet"
    Cleaner(
        spark, SHOPS, raw_path, cleaned_path, f"{before.folder}/business_grape.parquet"
    ).run()
    old_ids = {row["raw_id"]: row["id"] for row in stored_rows(cleaned_path)}
    expected_diff = list(diff_cleaned_rows(before, after))
    assert set(values(expected_diff, "action")) == {
        "kept",
        "updated",
        "added",
        "removed",
    }

    for table in stops:
        with stopping_before_publishing(tmp_path / table):
            reclean(spark, raw_path, cleaned_path, vocabulary_path)
        assert {10, 11, 14, 20} <= set(values(stored_rows(cleaned_path), "raw_id"))
    actual_diff = collect_as_dicts(
        reclean(spark, raw_path, cleaned_path, vocabulary_path)
    )
    actual_rows = stored_rows(cleaned_path)
    expected_rows = list(cleaned_rows_by_raw_id(after).values())
    assert_same_rows(
        [only(row, expected_rows[0]) for row in actual_rows], expected_rows
    )
    assert all(
        row["id"] == old_ids.get(row["raw_id"], row["id"]) for row in actual_rows
    )
    assert_same_rows(
        stored_rows(f"{cleaned_path}_changes"),
        [row for row in expected_diff if row["action"] != "kept"],
    )
    assert values(stored_rows(f"{cleaned_path}_quarantine"), "raw_id") == [12]
    if stops:
        return

    assert_same_rows(actual_diff, expected_diff)
    assert set(
        values(
            collect_as_dicts(reclean(spark, raw_path, cleaned_path, vocabulary_path)),
            "action",
        )
    ) == {"kept"}
    assert stored_rows(cleaned_path) == actual_rows
    write_table(
        tmp_path / "grown.parquet",
        "crawled_bottles",
        [*RAW_ROWS, {"id": 30, "website": "merchant"}],
    )
    assert (
        Cleaner(
            spark, SHOPS, str(tmp_path / "grown.parquet"), cleaned_path, vocabulary_path
        ).run()
        == 1
    )
    assert len(set(values(stored_rows(cleaned_path), "id"))) == len(actual_rows) + 1
