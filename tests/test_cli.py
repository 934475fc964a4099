"""End-to-end CLI tests, from captured pages to a cleaned table."""

import json

import pytest

from cuverie.cli import main
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.brute_force.basics import FIELDS
from tests.comparing import assert_same_rows, stored_rows
from tests.odd_tables import write_table


@pytest.fixture
def cuverie(spark, folders, tmp_path):
    """Return a CLI runner that replaces IN with the edge-case data directory and OUT with a temporary directory."""

    def run(command):
        main(
            [
                arg.replace("OUT", str(tmp_path)).replace("IN", folders["odd"])
                for arg in command.split()
            ]
        )

    return run


def test_list(cuverie, capsys):
    cuverie("list")
    assert "\nprice_outliers: Offers priced far" in capsys.readouterr().out


def test_collect_then_clean(cuverie, inputs, tmp_path):
    cuverie(
        "collect --shops auction --pages IN/product_pages.parquet --listings IN/listing_pages.parquet --raw OUT/raw"
    )
    assert len(stored_rows(tmp_path / "raw")) == 3
    cuverie("collect --pages IN/product_pages.parquet --raw OUT/raw")
    assert len({row["id"] for row in stored_rows(tmp_path / "raw")}) == len(
        REFERENCE_IMPLEMENTATIONS["stream_pages_to_raw"](inputs["odd"])
    )
    cuverie(
        "clean --raw OUT/raw --vocabulary IN/business_grape.parquet --cleaned OUT/cleaned"
    )
    assert {row["grape"] for row in stored_rows(tmp_path / "cleaned")} == {
        "60_malbec/40_merlot",
        "Merlot",
        None,
    }


def test_run_applies_parameter_and_saves_output(cuverie, inputs, tmp_path):
    cuverie("run app_complaint_terms --tables IN --set terms=1 --save OUT/terms")
    assert_same_rows(
        stored_rows(tmp_path / "terms"),
        list(REFERENCE_IMPLEMENTATIONS["app_complaint_terms"](inputs["odd"]))[:1],
    )


def test_run_rejects_unsupported_job_parameter(cuverie, capsys):
    with pytest.raises(SystemExit):
        cuverie("run price_outliers --tables IN --output OUT")
    assert "price_outliers takes factor, fewest_peers" in capsys.readouterr().err


def test_run_reports_missing_input_as_one_line_error(cuverie, capsys):
    with pytest.raises(SystemExit):
        cuverie("run price_outliers --tables OUT")
    assert "cuverie: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_search(cuverie, tmp_path):
    cuverie(
        "search --tables IN --country France --min-rating 4 --max-price none --order-by price --no-descending "
        "--page-size 2 --first-page 2 --last-page 2 --save OUT/found"
    )
    assert sorted(
        (row["result_no"], row["vintage_id"]) for row in stored_rows(tmp_path / "found")
    ) == [(3, 1), (4, 4)]


def test_extract(cuverie, tmp_path):
    (tmp_path / "profile.json").write_text(
        json.dumps([{"name": "heading", "locator": "h1", "fallback": "div.ad>b"}])
    )
    cuverie(
        "extract --pages IN/pages.parquet --profile OUT/profile.json --save OUT/read"
    )
    assert {
        row["page_id"]: row["heading"] for row in stored_rows(tmp_path / "read")
    } == {0: "x", 1: "x", 2: "y", 3: None}


def test_stream(cuverie, inputs, tmp_path):
    write_table(
        tmp_path / "inbox/crawled_bottles/1.parquet",
        "crawled_bottles",
        inputs["odd"].crawled_bottles,
    )
    cuverie(
        "stream cleaned-bottles --inbox OUT/inbox --table OUT/newest --vocabulary IN/business_grape.parquet"
    )
    assert_same_rows(
        stored_rows(tmp_path / "newest"),
        REFERENCE_IMPLEMENTATIONS["stream_clean_bottles"](inputs["odd"]),
    )
    reasons = {row["reason"] for row in stored_rows(tmp_path / "newest_quarantine")}
    assert reasons == {
        "no url",
        "over 400 characters: soil",
        "over 400 characters: grape",
    }

    successor_args = "--inbox OUT/inbox --table OUT/successor --known OUT/newest"
    cuverie(
        f"stream cleaned-bottles {successor_args} --vocabulary IN/business_grape.parquet"
    )
    assert_same_rows(
        stored_rows(tmp_path / "successor"), stored_rows(tmp_path / "newest")
    )
    with pytest.raises(SystemExit):
        cuverie(f"stream fetch-health {successor_args}")


def test_import_publish_and_query(cuverie, tmp_path):
    # Build a CSV dump with one synthetic bottle and one malformed row.
    bottle = {
        "name": "Cuvée",
        "vintage": "2019",
        "winery": "Clos Un",
        "grape": "100% Merlott",
        "price": "7.5",
    }
    fields = [
        (bottle | {"url": "u", "website": "auction"}).get(name, "") for name in FIELDS
    ]
    (tmp_path / "dump.csv").write_text(
        f"header\n1,{','.join(fields)}\nbad\n", encoding="utf-8"
    )
    cuverie("import dump OUT/dump.csv OUT/raw --save OUT/report")
    assert stored_rows(tmp_path / "report") == [
        {"read": 2, "stored": 1, "known": 0, "set_aside": 1}
    ]
    input_args = "--raw OUT/raw --vocabulary IN/business_grape.parquet --responses IN/explore_responses.parquet"
    cuverie(
        f"publish --database from_the_command_line --location OUT/db --compact {input_args}"
    )
    statement = "SELECT title_case(grapes[0]) AS grape, lowest_per_litre FROM from_the_command_line.wines"
    main(
        [
            "sql",
            statement,
            "--database",
            "from_the_command_line",
            "--save",
            str(tmp_path / "answer"),
        ]
    )
    assert stored_rows(tmp_path / "answer") == [
        {"grape": "Merlot", "lowest_per_litre": 10.0}
    ]
