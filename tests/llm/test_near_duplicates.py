import random

import numpy as np
import pyarrow as pa
import pytest

from cuverie.llm import near_duplicates, queries
from cuverie.llm.min_max_hashing import build_shingle_sets
from cuverie.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    document,
    documents,
    ascii_lower,
    random_sentence,
    replace_words,
    min_reachable_ids,
    words_of,
)


def shingles(text):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_groups(rows):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap and 100 * overlap >= 85 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    component_ids = min_reachable_ids(ids, is_similar)
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(ids, shingle_sets, component_ids)
    ]


def make_near_duplicate_corpus():
    """Build a corpus of successive edits, variants near the similarity threshold, templated pages and unrelated texts."""
    rng, texts = random.Random(0), [random_sentence(0, 100)]
    for step in range(25):
        texts.append(replace_words(texts[-1], {step * 37 % 100}, step))
    texts += [
        replace_words(
            random_sentence(1, 150), rng.sample(range(0, 150, 15), 1 + n % 3), n % 4
        )
        for n in range(120)
    ]
    texts += [
        f"{random_sentence(2, 100)} {random_sentence(100 + n, 8 + n)}"
        for n in range(30)
    ]
    texts += [random_sentence(200 + n, 30) for n in range(20)]
    rng.shuffle(texts)
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("block_bytes", [SimilarityConfig.block_bytes, 12_000])
def test_groups_match_brute_force_at_any_block_size(spark, block_bytes):
    result_df = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_corpus()),
        SimilarityConfig(percent=85, block_bytes=block_bytes),
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_groups(make_near_duplicate_corpus())
    )


def test_candidate_rows_scale_linearly_for_templated_pages(spark, monkeypatch):
    def make_page(doc_id):
        words = random_sentence(0, 200).split()
        rng = random.Random(doc_id - doc_id % 2 * (doc_id < 20))
        for position in range(20, 200, 40):
            words[position] = f"value{rng.randrange(150)}"
        return document(doc_id, " ".join(words + ["too"] * (doc_id % 2)))

    candidate_dfs = []
    verify_candidates = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda *args: candidate_dfs.append(args[0]) or verify_candidates(*args),
    )
    for size in (300, 600):
        rows = list(map(make_page, range(size)))
        result_df = find_near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(percent=85, block_bytes=24_000)
        )
    groups = result_df.collect()
    assert (
        to_multiset(groups) == to_multiset(reference_groups(rows))
        and 10 <= sum(not row.kept for row in groups) < len(rows) / 3
    )
    small_count, large_count = (candidate_dfs[i].distinct().count() for i in (1, 3))
    assert large_count < 2.5 * small_count and large_count < 8 * len(rows)


def test_handles_edge_case_rows_short_texts_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(60)]
    texts = ["Two Words", "two\twords", "words two", "É", "é"]
    texts += map(" ".join, (words[:24], words[:21], words[30:55], words[30:51]))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(None, random_sentence(4, 70) + " more"),
        *(document(20 + n, text) for n, text in enumerate(texts)),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(percent=85)
    ).collect()
    assert to_multiset(actual) == to_multiset(reference_groups(rows))
    assert {(26, 17, 25, False), (28, 17, 28, True)} <= set(to_multiset(actual))


def test_keeps_exactly_one_row_per_group(spark):
    first = random_sentence(1, 100)
    second = random_sentence(2, 100)
    expected = [
        document(3, first),
        document(3, second),
        document(None, random_sentence(3, 9)),
        document(8, ""),
        document(9, None),
    ]
    duplicates = [
        document(3, first),
        document(4, replace_words(first, {30, 60}, "new")),
        document(None, second),
    ]
    assert to_multiset(
        drop_near_duplicates(documents(spark, duplicates + expected)).collect()
    ) == to_multiset(expected)


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    texts = [
        text
        for seed in range(300)
        for text in (
            random_sentence(seed, 64),
            replace_words(random_sentence(seed, 64), {9, 19, 29, 39}, "z"),
        )
    ]
    signatures = build_shingle_sets(pa.array(texts), 5).signatures(64)
    matches = signatures[::2] == signatures[1::2]
    assert [matches[:, ::2].mean(), matches[:, 1::2].mean()] == pytest.approx(
        [0.5, 0.5], abs=0.015
    )
    assert np.var(matches.mean(axis=1)) < 1.25 * 0.25 / 128


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_threshold_share_an_lsh_bucket(percent):
    texts = [
        " ".join(random_sentence(seed, 24).split()[:n_words])
        for seed in range(2000)
        for n_words in (24, percent // 5 + 4)
    ]
    buckets = build_shingle_sets(pa.array(texts), 5).buckets(
        SimilarityConfig(percent).bands, SimilarityConfig.permutations_per_band
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_query_matches_reference_sql(assert_matches_sql):
    schema = assert_matches_sql(queries.group_near_duplicates)
    assert (
        schema
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
