"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from cuverie.functions.sql import named
from cuverie.learning.locators import newest_pages
from cuverie.operators.groups import (
    latest_per_group,
    leading,
    lookup_join,
    lookup_join_non_null,
    prefilter_by_keys,
)
from cuverie.operators.similar_pairs import similar_pairs
from cuverie.plans import cleaning, collection, offers, quality, vintages
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.sources import ratings_api
from cuverie.sources.tables import load
from tests.brute_force.pages import linked_capture_ids


@pytest.fixture
def table(spark, folders):
    return lambda name: load(spark, folders["sample"], name)


def test_cleaning_uses_single_scan_and_no_shuffle(table, plan_of):
    cleaned_df = cleaning.clean_bottles(
        table("crawled_bottles"),
        cleaning.SHOPS,
        build_grape_matcher(table("business_grape")),
    )
    plan = plan_of(cleaned_df)
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
    ) == (1, 0, 1)
    assert "PushedFilters: [In(website" in plan


def test_scan_prunes_unused_columns(spark, folders, plan_of):
    plan = plan_of(offers.typed_bottle_measures(spark, folders["sample"]), "formatted")
    assert (
        "struct<id:bigint,vintage:string,bottle_size:string,alcool:string,price:string>"
        in plan
    )


@pytest.mark.parametrize(
    "build",
    [
        collection.product_attribute_pairs,
        quality.extraction_coverage,
    ],
)
def test_pages_are_parsed_once_and_never_shuffled(build, spark, folders, plan_of):
    df = build(spark, folders["sample"])
    assert plan_of(df).count("ArrowEvalPython") == 1
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(df, "formatted"))
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )


def count_exchanges_with_column(column, plan):
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) \w*Exchange\nInput.*", plan)
    )


def test_images_and_training_pages_are_shuffled_once(table, plan_of):
    summaries_df = vintages.summarize_matches(table("explore_responses"))
    plan = plan_of(
        vintages.with_images(summaries_df, table("label_images"), summaries_df),
        "formatted",
    )
    assert (
        count_exchanges_with_column("image_bytes", plan)
        + count_exchanges_with_column("img_content", plan)
        == 1
    )
    pages_df = newest_pages(
        table("product_pages"), offers.get_current_offers(table("crawled_bottles"))
    )
    assert count_exchanges_with_column("html", plan_of(pages_df, "formatted")) == 1


def test_prefilter_does_not_shuffle_input_and_is_skipped_without_key_count(
    spark, plan_of
):
    df = spark.range(100)
    keys_df = spark.sql("SELECT * FROM VALUES (3), (3), (7), (NULL) AS keys (id)")
    broadcast_df, bloom_df = (
        prefilter_by_keys(df, keys_df, "id", key_count) for key_count in (4, 10**9)
    )
    assert sorted(row.id for row in broadcast_df.collect()) == [
        3,
        7,
    ] and "hashpartitioning" not in plan_of(broadcast_df)
    assert sorted(row.id for row in bloom_df.collect()) == [
        3,
        7,
    ] and "bit_or" in plan_of(bloom_df)
    assert plan_of(bloom_df).count("hashpartitioning(") == plan_of(bloom_df).count(
        "hashpartitioning(_sieve_word"
    )
    assert prefilter_by_keys(df, keys_df, "id", None) is df


def test_prefilter_preserves_details_and_images(table):
    summaries_df = vintages.summarize_matches(table("explore_responses")).where(
        "position = 1"
    )

    def collect_wines(key_count):
        detailed_df = vintages.with_details(
            summaries_df, table("vintage_details"), key_count
        )
        return (
            vintages.with_images(
                detailed_df, table("label_images"), summaries_df, key_count
            )
            .orderBy("response_id")
            .collect()
        )

    expected = collect_wines(None)
    assert (
        any(row.img_content for row in expected)
        and collect_wines(len(expected)) == collect_wines(10**9) == expected
    )


def test_only_new_linked_pages_are_parsed(
    spark, folders, inputs, tmp_path, monkeypatch
):
    original_extract = collection.extract_bottles
    parsed_ids = []

    def extract_spy(captures, shops):
        parsed_ids.append(
            {row.capture_id for row in captures.select("capture_id").collect()}
        )
        return original_extract(captures, shops)

    monkeypatch.setattr(collection, "extract_bottles", extract_spy)
    for _ in range(2):
        collection.collect_all_shops(spark, folders["odd"], str(tmp_path))
    assert (
        parsed_ids[0]
        and parsed_ids[0] <= linked_capture_ids(inputs["odd"])
        and not parsed_ids[1]
    )


def test_null_join_keys_never_match_and_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(400).selectExpr("id", "if(id = 7, id, NULL) AS key")
    lookup_df = session.sql(
        "SELECT * FROM VALUES (7L, 'seven'), (NULL, 'none') AS facts (key, fact)"
    )
    joined_rows = (
        lookup_join_non_null(df, lookup_df, "key", ["id"])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(joined_rows) == 400 and [
        (row.id, row.fact) for row in joined_rows if row.fact
    ] == [(7, "seven")]
    assert len({row.task for row in joined_rows if row.key is None}) > 2


def test_optimizer_does_not_duplicate_json_parsing(spark, folders, table, plan_of):
    matches_plan = plan_of(
        ratings_api.get_latest_matches(table("explore_responses"), name="vintage.name")
    )
    assert matches_plan.count("from_json") == ratings_api.MATCHES.count("from_json")
    assert matches_plan.count("lengthOfJsonArray") == 1
    details_plan = plan_of(ratings_api.details(table("vintage_details")))
    assert details_plan.count("from_json") == ratings_api.DETAIL.count("from_json")
    assert (
        plan_of(quality.api_path_census(spark, folders["sample"])).count(
            "ArrowEvalPython"
        )
        <= 2
    )


def test_partial_aggregation_and_group_limit_run_before_shuffle(table, plan_of):
    bottles_df = table("crawled_bottles").select("id", "url")
    assert re.search(
        "Exchange.*partial_max_by",
        plan_of(latest_per_group(bottles_df, ["url"], ["id"])),
        re.DOTALL,
    )
    assert re.search(
        "Exchange.*WindowGroupLimit.*Partial",
        plan_of(leading(bottles_df, ["url"], "id", 3)),
        re.DOTALL,
    )


def test_signatures_are_not_auto_broadcast(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert "Broadcast" not in plan_of(
        similar_pairs(session.range(50).selectExpr("concat('clos ', id) AS text"), 90)
    )


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").agg(*named(copies="count(*)")), ["key"]
    )
    assert sum(row.copies == 30_000 for row in joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)
