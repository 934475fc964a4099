"""Test the fuzzy name index against brute-force pairwise scoring. All names are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuverie.functions.ranking import BoundedRanker, box_upper_bounds
from cuverie.functions.similarity import BatchScorer
from cuverie.operators import name_index
from cuverie.operators.matching import Matcher
from cuverie.operators.name_index import NameIndex
from tests.brute_force.basics import score

# The digit and accented character share count buckets with letters, and the long strings exceed a 64-bit word.
TEXT_STRATEGY = st.one_of(
    st.text("aaq1 éi🍷", max_size=14), st.text("ab", min_size=62, max_size=67)
)
SYLLABLES = [
    start + vowel + end
    for start in "bcdfglmnprstv"
    for vowel in "aeiou"
    for end in ("", "n", "r", "s", "l")
]


def reference_search(query, pairs, top_k):
    scores = [(score(query, candidate), target) for target, candidate in pairs]
    best_scores = {
        target: max(value for value, scored_target in scores if scored_target == target)
        for target, _ in pairs
    }
    choices = sorted(
        ((target, value) for target, value in best_scores.items() if value),
        key=lambda c: (-c[1], c[0]),
    )
    return choices[:top_k], (
        sum(value == choices[0][1] for value, _ in scores) if choices else 0
    )


def wineries(count, rng):
    def random_word():
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    prefixes = ["chateau", "domaine", "clos", "mas", "cave de", "bodega"]
    names = (
        [rng.choice(prefixes), *(random_word() for _ in range(rng.randint(1, 2)))]
        for _ in range(count)
    )
    return sorted(set(map(" ".join, names)))


def add_typos(name, num_typos, rng):
    for _ in range(num_typos):
        pos = rng.randrange(len(name))
        name = name[:pos] + rng.choice(["", *"aerst"]) + name[pos + rng.randint(0, 1) :]
    return name


def column(spark, name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{name} string")


@settings(max_examples=150, deadline=None)
@given(
    st.lists(TEXT_STRATEGY, max_size=4),
    st.sets(st.tuples(st.sampled_from("wxyz"), TEXT_STRATEGY), max_size=8),
    st.integers(1, 3),
)
def test_pruning_preserves_top_matches_and_ties(queries, pairs, top_k):
    actual = BoundedRanker(pairs).search(queries, top_k)
    choices = [
        [tuple(choice.values()) for choice in query_choices]
        for query_choices in actual.choices.to_pylist()
    ]
    assert list(zip(choices, actual.tied)) == [
        reference_search(query, pairs, top_k) for query in queries
    ]


@given(
    st.text("abc", min_size=1, max_size=9),
    st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=4),
)
def test_box_upper_bound_is_at_least_max_candidate_score(query, candidates):
    query_vector, *candidate_vectors = np.array(
        [[len(text), *map(text.count, "abc")] for text in (query, *candidates)]
    )
    bound = box_upper_bounds(
        query_vector[None],
        np.min(candidate_vectors, axis=0)[None],
        np.max(candidate_vectors, axis=0)[None],
    )
    assert bound.item() >= max(score(query, candidate) for candidate in candidates)


def test_large_index_matches_brute_force_and_prunes_most_pairs(spark):
    rng = random.Random(0)
    vocabulary = wineries(102_000, rng)
    names = {
        add_typos(name, i % 4, rng)
        for i, name in enumerate(rng.sample(vocabulary, 110))
    }
    names |= {*wineries(8, rng), "zzza", "chateau"}
    index = NameIndex(
        column(spark, "target", vocabulary).selectExpr("target", "target AS candidate")
    )
    actual = index.closest(column(spark, "name", names)).collect()
    scorer = BatchScorer(vocabulary)
    assert (
        len(vocabulary) >= 100_000
        and {row.name for row in actual} == names
        and len(actual) == len(names)
    )
    for row in actual:
        scores = scorer.scores(row.name)
        assert (*row.choices[0], row.tied) == (
            vocabulary[scores.argmax()],
            scores.max(),
            (scores == scores.max()).sum(),
        )
    assert max(row.tied for row in actual) > 1
    assert sum(row.scored for row in actual) < len(names) * len(vocabulary) / 20
    assert (
        np.median([row.visits for row in actual])
        < len(vocabulary) / name_index.ENTRIES_PER_SHARD / 3
    )


def test_top_k_search_handles_edge_cases_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(name_index, "NAMES_PER_TILE", 2)
    pairs = [
        ("b", "merlot"),
        ("a", "merlot"),
        ("a", "merlau"),
        ("c", "syrah"),
        ("c", "x" * 300),
        ("d", "x" * 301),
    ]
    names = ["merlot", "merlo", "sirah", "x" * 300, "漢", "", None]
    invalid_pairs = [("e", ""), ("e", None), (None, "merlo")]
    vocabulary_df = spark.createDataFrame(
        pairs + invalid_pairs, "target string, candidate string"
    )
    for entries_df, valid_pairs in (
        (vocabulary_df, pairs),
        (vocabulary_df.limit(0), []),
    ):
        actual = (
            NameIndex(entries_df, entries_per_shard=2)
            .closest(column(spark, "name", names), 2)
            .collect()
        )
        expected = {
            name: reference_search(name or "", valid_pairs, 2) for name in names
        }
        assert (
            len(actual) == len(names)
            and {r.name: (list(map(tuple, r.choices)), r.tied) for r in actual}
            == expected
        )


@pytest.mark.parametrize("chars_per_task", [200_000, 40_000])
def test_matcher_pruning_preserves_best_match_with_and_without_broadcast(
    chars_per_task, spark
):
    rng = random.Random(1)
    vocabulary = wineries(1500, rng)
    names = [add_typos(name, 2, rng) for name in vocabulary[::100]]
    matcher = Matcher(
        column(spark, "target", vocabulary).selectExpr("target", "target AS candidate"),
        chars_per_task,
    )
    matched_df = matcher.match(column(spark, "name", names), "name", "best")
    actual = {row.name: row.best[0].target for row in matched_df.collect()}
    assert actual == {
        name: vocabulary[BatchScorer(vocabulary).scores(name).argmax()]
        for name in names
    }
