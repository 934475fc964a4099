"""Tests for Spark catalog tables and for publishing the wine catalogue to them."""

import uuid

import pytest

from cuverie.plans.publishing import TableNames, WineDatabase
from cuverie.schemas import LONG, TEXT, record
from cuverie.sinks.named_tables import NamedTable, create_database
from cuverie.sources.tables import load
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.comparing import assert_same_rows, collect_as_dicts
from tests.stopping import stopping_before_publishing

KEY_VALUE_SCHEMA = record(k=LONG, v=TEXT)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "a database"))
    return name


def pairs(spark, start, end):
    return spark.range(start, end).selectExpr("concat('v', id) AS v", "int(id) AS k")


def keys(table):
    return sorted(row.k for row in table.read().where("v = concat('v', k)").collect())


def test_append_resolves_columns_by_name_and_is_idempotent(spark, database):
    table = NamedTable(spark, database, "Pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    assert keys(table) == []
    for start, end in [(0, 6), (4, 9), (4, 9), (0, 0)]:
        table.append_new(pairs(spark, start, end))
    assert (
        keys(table) == list(range(9))
        and spark.sql(f"SELECT count(*) FROM {database}.pairs").first()[0] == 9
    )
    with pytest.raises(ValueError, match="no columns named w"):
        table.append_new(pairs(spark, 9, 10).withColumnRenamed("v", "w"))


def test_replayed_batch_reads_only_key_column(spark, database):
    table = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    table.append_new(pairs(spark, 0, 9))
    table.append_new(
        pairs(spark, 2, 9).selectExpr(
            "k", "if(k < 0, v, raise_error('v was read')) AS v"
        )
    )
    assert keys(table) == list(range(9))


def test_null_keys_are_always_appended_and_duplicate_keys_only_on_first_load(
    spark, database
):
    table = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    keyed_rows = [(1, "a"), (1, "a"), (1, "b"), (2, None)]
    null_key_rows = [(None, "c")]
    for rows in (keyed_rows, keyed_rows, keyed_rows + null_key_rows, null_key_rows, []):
        table.append_new(spark.createDataFrame(rows, KEY_VALUE_SCHEMA))
    assert_same_rows(
        collect_as_dicts(table.read()),
        [
            dict(zip(KEY_VALUE_SCHEMA.names, row))
            for row in keyed_rows + null_key_rows * 2
        ],
    )


def test_bucketed_join_shuffles_only_incoming_rows(spark, database, plan_of):
    table = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    table.append_new(pairs(spark, 0, 50))
    source_plan, target_plan = plan_of(
        table.lacking(spark.range(40, 60).toDF("k"))
    ).split("Range (")
    assert source_plan.count("Exchange") == 1 and "Exchange" not in target_plan
    assert "Bucketed: true" in target_plan and "GreaterThanOrEqual(k,40)" in target_plan


def test_replace_is_atomic_and_data_survives_drop_table(spark, database, tmp_path):
    table = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    table.replace(pairs(spark, 0, 5))
    with stopping_before_publishing(f"file:{tmp_path}/a database/pairs.versions"):
        table.replace(pairs(spark, 7, 9))
    assert keys(table) == [0, 1, 2, 3, 4]
    table.replace(table.read().where("k > 2"))
    assert [
        entry.name
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    ] == ["pairs"]

    spark.sql(f"DROP TABLE {database}.pairs")
    reopened = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=5)
    reopened.append_new(pairs(spark, 3, 6))
    assert keys(reopened) == [3, 4, 5]


def test_compaction_writes_one_file_per_bucket_and_tolerates_interruption(
    spark, database, tmp_path
):
    table = NamedTable(spark, database, "pairs", KEY_VALUE_SCHEMA, "k", buckets=3)
    for start in (0, 30):
        table.append_new(pairs(spark, start, start + 30))
    with stopping_before_publishing(f"file:{tmp_path}/a database/pairs.versions"):
        table.compact()
    assert len(table.read().inputFiles()) == 6
    assert (
        table.compact() and len(table.read().inputFiles()) == 3 and not table.compact()
    )
    table.append_new(pairs(spark, 50, 70))
    assert keys(table) == list(range(70))


def test_appends_to_user_created_table_unless_schema_differs(spark, database):
    spark.sql(
        f"CREATE TABLE {database}.mine USING parquet AS SELECT 1L AS k, 'v1' AS v"
    )
    table = NamedTable(spark, database, "mine", KEY_VALUE_SCHEMA, "k")
    table.append_new(pairs(spark, 0, 3))
    for schema in (record(k=LONG), record(v=TEXT, k=LONG), record(k=TEXT, v=TEXT)):
        with pytest.raises(ValueError, match="has the columns"):
            NamedTable(spark, database, "mine", schema)
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        NamedTable(spark, database, "../mine", KEY_VALUE_SCHEMA)
    assert (
        keys(table) == [0, 1, 2]
        and not NamedTable(
            spark, database, "mine", KEY_VALUE_SCHEMA, "k", buckets=1
        ).compact()
    )


def test_republish_replaces_wines_and_offers_join_needs_no_shuffle(
    spark, database, folders, inputs, plan_of
):
    wine_db = WineDatabase(spark, database, TableNames(wines="catalogue"), buckets=3)
    raw_df, responses_df = (
        load(spark, folders["odd"], name)
        for name in ("crawled_bottles", "explore_responses")
    )
    wine_db.raw.append_new(raw_df.where("id % 2 = 1"))
    assert wine_db.publish(responses_df).where("size(grapes) > 0").count() == 0
    wine_db.raw.append_new(raw_df)
    wine_db.vocabulary.replace(load(spark, folders["odd"], "business_grape"))
    assert_same_rows(
        collect_as_dicts(wine_db.publish(responses_df)),
        REFERENCE_IMPLEMENTATIONS["publish_wine_catalogue"](inputs["odd"]),
    )
    assert_same_rows(
        collect_as_dicts(wine_db.raw.read()), inputs["odd"].crawled_bottles
    )

    joined_df = spark.sql(
        f"SELECT id, wine_id, name_key FROM {database}.offers JOIN {database}.catalogue USING (wine_id)"
    )
    assert "Exchange" not in plan_of(joined_df)
    expected = REFERENCE_IMPLEMENTATIONS["match_offers_across_shops"](inputs["odd"])
    assert_same_rows(
        collect_as_dicts(joined_df),
        [{name: row[name] for name in joined_df.columns} for row in expected],
    )
