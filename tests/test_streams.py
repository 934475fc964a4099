"""Test streaming jobs with out-of-order data, interruptions and replayed batches."""

import json
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from cuverie.operators.matching import Matcher
from cuverie.plans.vocabulary import candidates, build_grape_matcher
from cuverie.sources.tables import load, read_stream
from cuverie.streaming import bottles, captures, vintages
from cuverie.streaming.runner import state_on_disk
from cuverie.streaming.state import first_per_key, aggregate_per_key
from tests.brute_force import REFERENCE_IMPLEMENTATIONS
from tests.brute_force.basics import only
from tests.brute_force.catalogue import override_tables
from tests.comparing import assert_same_rows, collect_as_dicts, stored_rows
from tests.odd_tables import make_timestamp, write_table
from tests.stopping import stopping_before_publishing

# Replay job name -> (stream start function, source tables, output table factory, expected side table row counts).
STREAMS = {
    "stream_pages_to_raw": (
        captures.load_raw_bottles,
        ["product_pages"],
        captures.raw_bottles_table,
        {"failed": 3, "quarantine": 1},
    ),
    "stream_fetch_health": (
        captures.watch_fetches,
        ["product_pages"],
        captures.health_table,
        {},
    ),
    "stream_clean_bottles": (
        bottles.keep_newest_cleaned,
        ["crawled_bottles"],
        bottles.newest_bottles_table,
        {},
    ),
    "stream_new_vintages": (
        vintages.pass_on_new_vintages,
        ["explore_responses"],
        vintages.new_vintages_table,
        {"malformed": 6},
    ),
    "stream_vintage_prices": (
        vintages.track_prices,
        ["explore_responses"],
        vintages.prices_table,
        {},
    ),
    "stream_match_details": (
        vintages.pair_with_details,
        ["explore_responses", "vintage_details"],
        vintages.pairs_table,
        {},
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_interruption_and_replay(
    name, spark, folders, inputs, tmp_path
):
    start_stream, sources, open_table, side_table_counts = STREAMS[name]
    path = str(tmp_path / "table")
    matcher_args = (
        [build_grape_matcher(load(spark, folders["odd"], "business_grape"))]
        if "clean" in name
        else []
    )

    def write_batch(batch_id):
        for source in sources:
            rows = getattr(inputs["odd"], source)
            # "First seen" depends on arrival order, so only stream_new_vintages receives its rows in order.
            batch = (
                rows[6 * batch_id : 6 * batch_id + 6]
                if name == "stream_new_vintages"
                else rows[2 - batch_id :: 3]
            )
            write_table(tmp_path / source / f"{batch_id}.parquet", source, batch)

    def run_stream():
        streams = [
            read_stream(spark, str(tmp_path / source), source) for source in sources
        ]
        start_stream(*streams, *matcher_args, path).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    with stopping_before_publishing(path):
        run_stream()
    run_stream()
    # Without its commit marker, Spark treats the last batch as incomplete and replays it.
    for marker in ("1", ".1.crc"):
        (tmp_path / "table_checkpoint" / "commits" / marker).unlink()
    run_stream()
    write_batch(2)
    run_stream()

    expected = list(REFERENCE_IMPLEMENTATIONS[name](inputs["odd"]))
    assert_same_rows(
        [
            only(row, expected[0])
            for row in collect_as_dicts(open_table(spark, path).read())
        ],
        expected,
    )
    assert {
        suffix: len(stored_rows(tmp_path / f"table_{suffix}"))
        for suffix in side_table_counts
    } == side_table_counts


def test_watermark_drops_only_rows_beyond_late_threshold(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch_id, days in enumerate([[20], [20], [19, 1]]):
        rows = [
            {
                "capture_id": day,
                "website": "market",
                "fetched_at": make_timestamp(days=day),
            }
            for day in days
        ]
        write_table(tmp_path / "inbox" / f"{batch_id}.parquet", "product_pages", rows)
        stream_df = read_stream(spark, str(tmp_path / "inbox"), "product_pages")
        captures.watch_fetches(stream_df, path, horizon="7 days").awaitTermination()
    attempts_by_hour = {
        row["hour_start"]: row["attempts"]
        for row in collect_as_dicts(captures.health_table(spark, path).read())
    }
    assert attempts_by_hour == {
        make_timestamp(minutes=-30, days=day): 1 for day in (19, 20)
    }
    assert list(tmp_path.glob("table_checkpoint/state/**/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stream_runs_on_interval_and_rejects_restart_without_checkpoint(
    spark, inputs, tmp_path
):
    rows = inputs["odd"].explore_responses
    path = str(tmp_path / "table")
    (tmp_path / "inbox").mkdir()
    responses_df = read_stream(spark, str(tmp_path / "inbox"), "explore_responses")
    query = vintages.pass_on_new_vintages(responses_df, path, every="100 milliseconds")
    try:
        for batch_id, batch in enumerate([rows[:5], rows[5:]]):
            write_table(tmp_path / "arriving.parquet", "explore_responses", batch)
            (tmp_path / "arriving.parquet").rename(
                tmp_path / "inbox" / f"{batch_id}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        stored_rows(tmp_path / "table"),
        REFERENCE_IMPLEMENTATIONS["stream_new_vintages"](inputs["odd"]),
    )

    shutil.copytree(tmp_path / "table", tmp_path / "copy")
    with pytest.raises(ValueError, match="copy_checkpoint is gone"):
        vintages.pass_on_new_vintages(responses_df, str(tmp_path / "copy"))


@pytest.mark.parametrize(
    "name", ["stream_new_vintages", "stream_vintage_prices", "stream_clean_bottles"]
)
def test_stateful_stream_does_not_read_output_table(
    name, spark, folders, inputs, tmp_path
):
    start_stream, (source,), open_table, _ = STREAMS[name]
    path, rows, matcher_args = (
        str(tmp_path / "table"),
        getattr(inputs["odd"], source),
        [],
    )
    if "clean" in name:
        candidates_df = candidates(load(spark, folders["odd"], "business_grape"))
        matcher_args = [
            Matcher(
                candidates_df.selectExpr("grape AS target", "candidate"),
                chars_per_task=50,
            )
        ]

    def run_batch(batch_id, batch):
        write_table(tmp_path / source / f"{batch_id}.parquet", source, batch)
        query = start_stream(
            read_stream(spark, str(tmp_path / source), source), *matcher_args, path
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    run_batch(0, rows[: len(rows) // 2])
    backups = {file: file.read_bytes() for file in tmp_path.glob("table/*/*.parquet")}
    for file in backups:
        # Corrupt the output for one batch so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    state_row_count = run_batch(1, rows[len(rows) // 2 :])
    for file, content in backups.items():
        file.write_bytes(content)
    expected = list(REFERENCE_IMPLEMENTATIONS[name](inputs["odd"]))
    assert_same_rows(collect_as_dicts(open_table(spark, path).read()), expected)
    quarantined = stored_rows(tmp_path / "table_quarantine") if "clean" in name else []
    assert backups and state_row_count == len(expected) + len(quarantined)


def test_hot_key_is_combined_map_side_and_large_integers_keep_precision(
    spark, tmp_path
):
    def combine(left, right):
        # The last field records how many rows were pre-aggregated before the first merge across tasks.
        partial_count = max(left[0], right[0]) if left[2] != right[2] else 0
        return (
            left[0] + right[0],
            max(left[1], right[1]),
            left[2],
            left[3] or right[3] or partial_count,
        )

    columns = "7 AS k", "1L AS n", f"{2**62} + id AS big", "id div 1000 AS file"
    input_df = spark.range(3000, numPartitions=3).selectExpr(*columns)
    input_df.selectExpr("*", "0L AS met").write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema(
        "k int, n long, big long, file long, met long"
    ).parquet(str(tmp_path / "in"))
    emitted = []
    writer = (
        aggregate_per_key(stream_df, combine)
        .writeStream.outputMode("update")
        .trigger(availableNow=True)
    )
    writer = writer.foreachBatch(lambda batch_df, _: emitted.extend(batch_df.collect()))
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert [(row.n, row.big, row.met) for row in emitted] == [
        (3000, 2**62 + 2999, 1000)
    ]


def test_first_per_key_emits_each_key_once_without_python_udfs(
    spark, plan_of, tmp_path
):
    schema = "k long, at int, label string"
    input_dir = str(tmp_path / "in")
    emitted = []
    for rows in (
        [(1, 7, "late"), (1, 5, None), (2, 9, "only")],
        [(1, 0, "earlier"), (3, 4, "late"), (3, 2, "first")],
    ):
        spark.createDataFrame(rows, schema).write.parquet(input_dir, mode="append")
        first_rows_df = first_per_key(
            spark.readStream.schema(schema).parquet(input_dir), "k", ["at"]
        )
        writer = first_rows_df.writeStream.outputMode("update").trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: emitted.append(sorted(map(tuple, batch_df.collect())))
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert emitted == [[(1, 5, None), (2, 9, "only")], [(3, 2, "first")]]
    assert not re.search("Pandas|Arrow|Python", plan_of(first_rows_df))


def test_aggregate_per_key_packs_state_into_one_column(spark, plan_of, tmp_path):
    stream_df = spark.readStream.schema("k int, a long, b long, c double").parquet(
        str(tmp_path)
    )
    (udf_args,) = re.findall(
        r"InPandasWithState \w+\((.*?)\)", plan_of(aggregate_per_key(stream_df, max))
    )
    assert len(udf_args.split(", ")) == 2


def test_state_store_disables_disk_preallocation(spark):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    with state_on_disk(spark):
        assert spark.conf.get(conf_key, None) == "false"
    assert spark.conf.get(conf_key, None) is None


def response(response_id, *matches):
    """Build a synthetic search response containing the given matches."""
    body = json.dumps(
        {"explore_vintage": {"matches": matches}}, indent=response_id % 2 or None
    )
    return {
        "response_id": response_id,
        "fetched_at": make_timestamp(minutes=response_id),
        "http_status": 200,
        "body": body,
    }


def test_new_vintages_parses_only_needed_fields_and_keeps_irregular_matches(
    spark, capsys, tmp_path
):
    def make_match(vintage_id, name, amount, **wine):
        return {
            "vintage": {"id": vintage_id, "wine": {**wine, "name": name}},
            "price": {"amount": amount},
        }

    first = response(
        1,
        make_match(0, 0, 0.0),
        7,
        None,
        make_match(None, "no id", 1),
        make_match(5, "0", 2, style={"food": [1]}),
    )
    second = response(
        2,
        make_match(5, "again", 3),
        make_match(6, "", "free", winery={"name": "Cave"}, region=4),
    )
    rows = [first, first, second, response(3), response(4) | {"body": None}]
    write_table(tmp_path / "inbox" / "0.parquet", "explore_responses", rows)
    responses_df = read_stream(spark, str(tmp_path / "inbox"), "explore_responses")
    query = vintages.pass_on_new_vintages(responses_df, str(tmp_path / "table"))
    query.awaitTermination()
    assert sorted(
        map(
            tuple,
            vintages.new_vintages_table(spark, str(tmp_path / "table"))
            .read()
            .collect(),
        )
    ) == [
        (0, 1, 1, None, None, None, None),
        (5, 1, 5, "0", None, None, 2.0),
        (6, 2, 2, None, "Cave", None, None),
    ]
    assert [
        row["response_id"] for row in stored_rows(tmp_path / "table_malformed")
    ] == [4]
    query.explain()
    plan = capsys.readouterr().out
    assert "ratings_average" in plan and "top_list_rankings" not in plan


def test_prices_avoid_python_udfs_and_duplicate_responses_only_affect_counts(
    spark, capsys, tmp_path
):
    def make_price_response(response_id, *prices):
        return response(
            response_id,
            *(
                {"vintage": {"id": key}, "price": {"amount": amount}}
                for key, amount in prices
            ),
        )

    latest = make_price_response(
        9, (1, 30), (2, 8), (None, 5), (3, 0), (3, None), (4, 7)
    )
    path = str(tmp_path / "table")
    batches = [
        [latest, latest, make_price_response(1, (1, 10))],
        [latest, make_price_response(5, (1, 20), (5, 2)), make_price_response(6)],
        [latest],
    ]
    batches[2] += [
        make_price_response(2, (4, 6), (4, 9)),
        make_price_response(7) | {"body": None},
    ]
    for batch_id, rows in enumerate(batches):
        write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet", "explore_responses", rows
        )
        query = vintages.track_prices(
            read_stream(spark, str(tmp_path / "inbox"), "explore_responses"), path
        )
        query.awaitTermination()
    assert sorted(
        map(tuple, vintages.prices_table(spark, path).read().drop("seen_at").collect())
    ) == [
        (1, 30.0, 20.0, 10.0, 6),
        (2, 8.0, 8.0, 8.0, 4),
        (4, 7.0, 9.0, 6.0, 6),
        (5, 2.0, None, 2.0, 1),
    ]
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Pandas|Arrow|Python", plan)


def test_concurrent_stream_starts_restore_session_config(spark):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    worker_entered = Event()
    main_exited = Event()
    original_provider = spark.conf.get(conf_key)

    def read_provider_in_worker():
        with state_on_disk(spark):
            worker_entered.set()
            main_exited.wait(60)
            return spark.conf.get(conf_key)

    with ThreadPoolExecutor(1) as pool:
        with state_on_disk(spark):
            future = pool.submit(read_provider_in_worker)
            worker_entered.wait(1)
        main_exited.set()
    assert "RocksDB" in future.result()
    assert spark.conf.get(conf_key) == original_provider


def test_stream_bootstraps_from_known_vintages_only_once(spark, inputs, tmp_path):
    rows = inputs["odd"].explore_responses
    path = str(tmp_path / "table")
    known_path = tmp_path / "known"
    all_vintages = list(REFERENCE_IMPLEMENTATIONS["stream_new_vintages"](inputs["odd"]))
    known_ids = [(row["vintage_id"],) for row in all_vintages[::2]]
    spark.createDataFrame(
        [*known_ids, (None,), *known_ids], "vintage_id long"
    ).write.parquet(str(known_path / "load=000002"))
    spark.createDataFrame([], "vintage_id long").write.parquet(
        str(known_path / "load=000001")
    )

    def run_batch(batch_id, batch):
        write_table(
            tmp_path / "inbox" / f"{batch_id}.parquet", "explore_responses", batch
        )
        responses_df = read_stream(spark, str(tmp_path / "inbox"), "explore_responses")
        vintages.pass_on_new_vintages(
            responses_df, path, known=str(known_path)
        ).awaitTermination()

    with stopping_before_publishing(path):
        run_batch(0, rows[:5])
    run_batch(1, [])
    for file in known_path.glob("load=000002/*.parquet"):
        # Corrupt the file so that any attempt to read it again fails.
        file.write_bytes(b"not Parquet")
    run_batch(2, rows)
    assert known_ids and all_vintages[1::2]
    assert_same_rows(stored_rows(tmp_path / "table"), all_vintages[1::2])


@pytest.mark.parametrize("name", ["stream_vintage_prices", "stream_clean_bottles"])
def test_recovery_from_lost_checkpoint_matches_uninterrupted_stream(
    name, spark, folders, inputs, tmp_path
):
    start_stream, (source,), open_table, _ = STREAMS[name]
    dataset = "odd" if "clean" in name else "larger"
    rows = getattr(inputs[dataset], source)
    matcher_args = (
        [build_grape_matcher(load(spark, folders[dataset], "business_grape"))]
        if "clean" in name
        else []
    )

    def run_batch(batch_id, table, known=None):
        input_dir = tmp_path / f"inbox_of_{table}"
        write_table(input_dir / f"{batch_id}.parquet", source, rows[3 - batch_id :: 4])
        stream_df = read_stream(spark, str(input_dir), source)
        known_path = known and str(tmp_path / known)
        start_stream(
            stream_df, *matcher_args, str(tmp_path / table), known=known_path
        ).awaitTermination()

    # The first table holds two versions of many keys, and every batch has rows that are late relative to that table.
    run_batch(0, "first")
    run_batch(1, "first")
    run_batch(2, "second", known="first")
    run_batch(3, "third", known="second")
    assert_same_rows(
        collect_as_dicts(open_table(spark, str(tmp_path / "third")).read()),
        REFERENCE_IMPLEMENTATIONS[name](inputs[dataset]),
    )


def test_prices_resume_from_backfill_without_previous_price_timestamps(
    spark, inputs, tmp_path
):
    rows = sorted(
        inputs["larger"].explore_responses,
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )
    reference = REFERENCE_IMPLEMENTATIONS["stream_vintage_prices"]
    table = vintages.prices_table(spark, str(tmp_path / "table"))
    backfill = list(
        reference(
            override_tables(inputs["larger"], explore_responses=rows[: len(rows) // 2])
        )
    )
    invalid_rows = [
        backfill[0] | {"vintage_id": None},
        backfill[0] | {"vintage_id": -5, "price": None},
    ]
    spark.createDataFrame(
        [*backfill, *backfill, *invalid_rows], table.schema
    ).write.parquet(known_path := str(tmp_path / "known"))
    write_table(
        tmp_path / "inbox" / "0.parquet", "explore_responses", rows[len(rows) // 2 :]
    )
    responses_df = read_stream(spark, str(tmp_path / "inbox"), "explore_responses")
    vintages.track_prices(
        responses_df, table.folder.path, known=known_path
    ).awaitTermination()
    assert_same_rows(collect_as_dicts(table.read()), reference(inputs["larger"]))


@pytest.mark.parametrize("known", ["", "table", "table/load=000001"])
def test_stream_rejects_bootstrapping_from_own_output(known, spark, tmp_path):
    responses_df = read_stream(spark, str(tmp_path), "explore_responses")
    with pytest.raises(ValueError, match="its own output"):
        vintages.track_prices(
            responses_df, str(tmp_path / "table"), known=str(tmp_path / known)
        )
