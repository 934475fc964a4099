"""Test the rules, as registered SQL functions and as Column functions, against the cleaning jobs."""

import inspect

import pytest
from pyspark.sql import functions as F

from cuverie import rules
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.sources.tables import load
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.brute_force.basics import only
from tests.brute_force.grapes import resolve_grape
from tests.comparing import assert_same_rows, collect_as_dicts

# Maps each job's output columns to the equivalent SQL rule calls.
RULE_CALLS_BY_JOB = {
    "clean_merchant_bottles": {"price": "merchant_price(price)"},
    "clean_boutique_bottles": {
        "name": "boutique_name(name, ranking, vintage)",
        "vintage": "clean_vintage(vintage)",
        "bottle_size": "boutique_size(bottle_size)",
        "alcool": "boutique_alcohol(alcool)",
        "viticulture": "boutique_farming(viticulture)",
        "grape": "boutique_blend(grape)",
    },
    "clean_auction_bottles": {
        "name": "auction_name(name, ranking, vintage, bottle_size)",
        "vintage": "clean_vintage(vintage)",
        "country": "auction_country(region)",
        "region": "auction_region(region)",
        "bottle_size": "auction_size(bottle_size)",
        "grape": "auction_grapes(grape)",
    },
}


@pytest.fixture
def session(spark):
    """Return an isolated session so that registered functions do not leak into other tests."""
    return spark.newSession()


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_sql_functions_match_cleaning_job_output(data, session, folders, inputs):
    rules.register(session)
    rules.register_grape_rules(
        session, build_grape_matcher(load(session, folders[data], "business_grape"))
    )
    load(session, folders[data], "crawled_bottles").createTempView("raw")
    for job, calls in RULE_CALLS_BY_JOB.items():
        columns = ", ".join(f"{call} AS {field}" for field, call in calls.items())
        actual_df = session.sql(
            f"SELECT id AS raw_id, {columns} FROM raw WHERE website = '{job.split('_')[1]}'"
        )
        assert_same_rows(
            collect_as_dicts(actual_df),
            [
                only(row, actual_df.columns)
                for row in REFERENCE_IMPLEMENTATIONS[job](inputs[data])
            ],
        )
    measures = "price_eur(price) price_eur, litres(bottle_size) litres, alcohol_percent(alcool) alcohol_percent"
    actual_df, expected = session.sql(
        f"SELECT id, {measures} FROM raw"
    ), REFERENCE_IMPLEMENTATIONS["typed_bottle_measures"](inputs[data])
    assert_same_rows(
        collect_as_dicts(actual_df), [only(row, actual_df.columns) for row in expected]
    )
    closest = session.sql("SELECT closest_grape('MERLÔTT'), closest_grape('#')").first()
    assert tuple(closest) == (resolve_grape(inputs[data], "merlott")[0], None)


def test_rules_use_no_python_udfs_and_propagate_nulls(spark, plan_of):
    null_df = spark.range(1).selectExpr("if(id > 0, 'x', NULL) AS `my text`")
    functions = [getattr(rules, name) for name in rules.RULES]
    actual_df = null_df.select(
        [
            rule(*["my text"] * len(inspect.signature(rule).parameters))
            for rule in functions
        ]
    )
    assert "Python" not in plan_of(actual_df) and set(actual_df.first()) == {None}


def test_rules_accept_any_column_name_and_are_composable(spark):
    input_df = spark.createDataFrame(
        [(" japon - HONSHU", "30ù syrah", "2")], ["cleaned", "blend", "piece"]
    )
    actual_df = input_df.where(rules.auction_country("cleaned") == "Japon").select(
        rules.fold_name(rules.auction_region(F.col("cleaned"))),
        rules.parse_blend(F.concat(F.lit("70% merlott "), "blend")),
        rules.boutique_name(F.lit("l'an 2"), vintage="piece", ranking=F.lit(None)),
        rules.title_case(F.lit("d'aunis")),
        rules.price_eur("piece") + 1,
    )
    assert tuple(actual_df.first()) == (
        "honshu",
        "70_Merlott/30_Syrah",
        "l an ",
        "D'Aunis",
        3.0,
    )


def test_registered_rules_support_prefix_group_by_and_describe(session):
    rules.register(session, "fold_name", prefix="wine_")
    query = "SELECT wine_fold_name(w) AS key, count(*) FROM VALUES ('Côt'), ('COT.') AS t(w) GROUP BY key"
    assert [tuple(row) for row in session.sql(query).collect()] == [("cot", 2)]
    assert "names are compared" in str(
        session.sql("DESCRIBE FUNCTION EXTENDED wine_fold_name").collect()
    )
    assert not session.catalog.functionExists("wine_litres")
