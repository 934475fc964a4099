"""Test the generic operators against brute force, using low thresholds to exercise their large-scale code paths."""

import random
import statistics
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuverie.functions.similarity import BatchScorer, find_similar_pairs, similarity
from cuverie.operators.graphs import connected_components, shortest_hops
from cuverie.operators.groups import semi_join, apply_bloom_filter
from cuverie.operators.matching import Matcher
from cuverie.operators.nearest import forward_asof_join
from cuverie.operators.ordered import (
    assign_slices,
    compute_median_bounds,
    with_row_number,
    with_running_aggregates,
)
from cuverie.operators.similar_pairs import similar_pairs
from tests.brute_force.basics import families, group_by, score
from tests.comparing import collect_as_dicts


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles still span multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


TEXT_STRATEGY = st.text("ab é🍇", max_size=150)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6), TEXT_STRATEGY)
def test_similarity_scores_match_reference_implementation(texts, query):
    expected = [score(text, query) for text in texts]
    assert BatchScorer(texts).scores(query).tolist() == expected
    assert [similarity(text, query) for text in texts] == expected


VOCABULARY = [
    ("cabernet franc", "cabernet franc"),
    ("cabernet sauvignon", "cabernet sauvignon"),
    ("malbec", "malbec"),
    ("malbec", "cot"),
    ("malbec", "auxerrois"),
    ("auxerrois", "auxerrois"),
    ("trebbiano", "trebbiano"),
    ("trebbiano", "ugni blanc"),
]


@pytest.mark.parametrize("chars_per_task", [10_000, 40], ids=["broadcast", "sharded"])
def test_fuzzy_matcher_returns_top_matches(spark, chars_per_task):
    def get_top_matches(name):
        scores = {
            target: max(score(name, c) for t, c in VOCABULARY if t == target)
            for target, _ in VOCABULARY
        }
        ranked = sorted(
            (-best_score, target) for target, best_score in scores.items() if best_score
        )
        return [
            {"target": target, "score": -negated_score}
            for negated_score, target in ranked[:3]
        ]

    name_lists = [
        ["cab fr", "auxerrois", "cab fr"],
        ["ugnie", "", None, "???"],
        [],
        None,
        ["cot"],
        ["cot"],
    ]
    matcher = Matcher(
        spark.createDataFrame(VOCABULARY, "target string, candidate string"),
        chars_per_task,
    )
    df = spark.createDataFrame(
        [(names,) for names in name_lists], "names array<string>"
    )
    rows = collect_as_dicts(matcher.match_each(df, "names", "choices", 3))
    assert len(rows) == len(name_lists)
    for row in rows:
        assert row["choices"] == [
            get_top_matches(name or "") for name in row["names"] or []
        ]


def make_typo_clusters():
    """Generate random strings of varying length, each with variants containing progressively more typos."""
    rng, texts = random.Random(3), set()
    for length in [*range(1, 62, 3), 90, 140]:
        chars = list("chateau " * (length > 20)) + rng.choices(
            "aeinrst lomdé葡-", k=length
        )
        for _ in range(4 + length // 5):
            texts.add("".join(chars))
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = (
                [] if len(chars) > 1 and rng.random() < 0.5 else [chars[pos], "z"]
            )
    return sorted(texts)


@pytest.mark.parametrize(
    ("threshold", "texts_per_tile"), [(80, 500), (90, 500), (90, 4), (95, 500)]
)
def test_similar_pairs_matches_brute_force(spark, threshold, texts_per_tile):
    texts = make_typo_clusters()
    scorer = BatchScorer(texts)
    scores = {text: dict(zip(texts, scorer.scores(text).tolist())) for text in texts}
    expected = [
        (a, b, scores[a][b])
        for a, b in combinations(texts, 2)
        if scores[a][b] >= threshold
    ]
    actual_df = similar_pairs(
        spark.createDataFrame(zip(texts), "text string"), threshold, texts_per_tile
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


@pytest.mark.parametrize("threshold", [70, 90])
def test_bigram_count_filter_has_no_false_negatives(threshold):
    texts = make_typo_clusters()
    scored_pairs = ((a, b, similarity(a, b)) for a, b in combinations(texts, 2))
    assert find_similar_pairs(texts, texts, threshold) == [
        triple for triple in scored_pairs if triple[2] >= threshold
    ]


@pytest.mark.parametrize("last_edges", [10_000, 5], ids=["in one task", "contracted"])
def test_connected_components_on_chain_star_and_random_graphs(spark, last_edges):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(7, 7), (8, 7)]
    )
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    labels = collect_as_dicts(
        connected_components(spark.createDataFrame(edges, "a int, b int"), last_edges)
    )
    actual = [
        sorted(row["node"] for row in rows)
        for rows in group_by(labels, "component").values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, families({node for edge in edges for node in edge}, edges))
    )


@pytest.mark.parametrize(
    "links_per_task", [10_000, 20], ids=["in one task", "by doubling"]
)
def test_shortest_hops_with_cycles_branches_and_ties(spark, links_per_task):
    edges = [(n, n + 1) for n in range(3, 150)] + [
        (2, 3),
        (1, 3),
        (149, 4),
        (10, 20),
        (500, 501),
        (501, None),
    ]
    rows = [("long", node, node in (1, 2), target) for node, target in edges]
    rows += [
        ("short", 3, True, 4),
        ("short", 4, False, 5),
        ("never started", 1, False, 1),
    ]
    edges_df = spark.createDataFrame(
        rows, "graph string, node int, is_start boolean, target int"
    )
    expected = [
        ("long", 1, 0, 1),
        ("long", 2, 0, 2),
        ("short", 3, 0, 3),
        ("short", 4, 1, 3),
    ]
    expected += [
        ("long", node, node - 2 if node < 20 else node - 11, 1)
        for node in range(3, 150)
    ]
    assert sorted(
        map(tuple, shortest_hops(edges_df, links_per_task).collect())
    ) == sorted(expected)


def test_shortest_hops_when_branching_prevents_path_doubling(spark):
    rows = [
        ("ladder", node, node == 0, node + step)
        for node in range(130)
        for step in range(1, 7)
    ]
    edges_df = spark.createDataFrame(
        rows, "graph string, node int, is_start boolean, target int"
    )
    actual = shortest_hops(edges_df, links_per_task=20).collect()
    assert sorted((row.node, row.hops) for row in actual) == [
        (node, (node + 5) // 6) for node in range(130)
    ]


@pytest.mark.parametrize("most_bytes", [10_000, 0], ids=["broadcast", "shuffled"])
def test_semi_join_keeps_matching_rows_including_null_keys(spark, most_bytes):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, n int"
    )
    keys_df = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string")
    assert sorted(
        row.n for row in semi_join(df, keys_df, ["k"], most_bytes).collect()
    ) == [1, 2, 4]


@pytest.mark.parametrize(("words", "most_strays"), [(1 << 21, 0), (250, 0.05), (1, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_strays
):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id % 7), '0') AS tag")
    keys_df = df.where("id % 10 = 0").selectExpr("int(id) AS id", "tag")
    filtered_df = apply_bloom_filter(df, keys_df, ["id", "tag"], words)
    ids = sorted(row.id for row in filtered_df.collect())
    assert filtered_df.columns == df.columns and [
        n for n in ids if n % 10 == 0
    ] == list(range(0, 20_000, 10))
    assert len(ids) - 2000 <= most_strays * 18_000


def test_row_numbers_are_global_across_partitions(scattered):
    numbered_df = with_row_number(
        scattered.range(0, 5000, 1, 7), [F.desc("id")], "number"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n, 5000 - n) for n in range(5000)
    ]


def test_running_aggregates_span_slice_boundaries(scattered):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaabcdefg"), i, rng.randrange(100)) for i in range(400)]
    sliced_df = assign_slices(
        scattered.createDataFrame(rows, "k string, n int, v int"),
        ["k"],
        "n",
        rows_per_slice=9,
    )
    aggregated_df = with_running_aggregates(
        sliced_df,
        ["k"],
        "n",
        before={"total": ("sum", "v"), "peak": ("max", "v")},
        after={"low": ("min", "v")},
    )
    actual = collect_as_dicts(aggregated_df)
    assert len(actual) == len(rows)
    assert max(map(len, group_by(actual, "_slice").values())) <= 9
    for row in actual:
        preceding, following = (
            [v for k, n, v in rows if k == row["k"] and (n - row["n"]) * sign > 0]
            for sign in (-1, 1)
        )
        assert (row["total"], row["peak"], row["low"]) == (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )


def test_median_bounds_are_exact(scattered):
    rng = random.Random(6)
    groups = {
        size: [rng.randrange(size // 2 + 2) for _ in range(size)]
        for size in [*range(1, 30), 2000, 2001]
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual_df = compute_median_bounds(
        scattered.createDataFrame(rows, "k int, v int"), ["k"], "v"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in groups.items()
    ]


def test_forward_asof_join_returns_first_match_within_tolerance(spark):
    rng = random.Random(7)
    left_rows = [(rng.choice("aab"), rng.randrange(-100, 100)) for _ in range(300)]
    right_rows = [(rng.choice("abc"), rng.randrange(-100, 100), i) for i in range(60)]
    joined_rows = forward_asof_join(
        spark.createDataFrame(left_rows, "k string, moment long"),
        spark.createDataFrame(right_rows, "k string, moment long, reply int"),
        "k",
        "reply",
        wait=10,
    ).collect()
    assert len(joined_rows) == len(left_rows)
    for key, left_ts, reply in joined_rows:
        candidates = [
            (ts, value)
            for k, ts, value in right_rows
            if k == key and left_ts <= ts <= left_ts + 10
        ]
        assert reply == min(candidates, default=(0, None))[1]
