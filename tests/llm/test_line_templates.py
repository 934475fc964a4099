import math
import re
from collections import Counter, defaultdict

import pytest

from cuverie.llm import queries
from cuverie.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    document,
    documents,
    random_sentence,
    words_of,
)


def reference_deduplicate_lines(rows):
    """Remove recurring lines in pure Python and return the resulting texts by document ID."""
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    texts_by_line = defaultdict(set)
    for text in min_id_by_text:
        for tokens in filter(None, map(words_of, text.split("\n"))):
            texts_by_line[tuple(tokens)].add(text)

    def get_token_keys(tokens):
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return [
            (len(masked), *masked[:2], position, token)
            for position, token in enumerate(masked)
        ]

    support = Counter(
        key
        for tokens, texts in texts_by_line.items()
        for _ in texts
        for key in get_token_keys(tokens)
    )

    def infer_template(tokens):
        ranked = sorted(
            (support[key] for key in get_token_keys(tokens)[2:]), reverse=True
        )
        threshold = ranked[math.ceil(len(ranked) / 2) - 1] if ranked else 0
        template = tuple(
            key[-1] if support[key] >= threshold else "<*>"
            for key in get_token_keys(tokens)
        )
        wildcard_mask = "".join(
            "*" if support[key] < threshold else " " for key in get_token_keys(tokens)
        )
        is_supported = (
            threshold >= 3 + 2 * wildcard_mask.count("*") and "***" not in wildcard_mask
        )
        return (
            template
            if is_supported and any(map(str.isalpha, "".join(template)))
            else tuple(tokens)
        )

    texts_by_template = defaultdict(set)
    for tokens, texts in texts_by_line.items():
        texts_by_template[infer_template(tokens)] |= texts

    def should_keep(line, text):
        texts = texts_by_template[infer_template(words_of(line))]
        return len(texts) < 3 or text == min(texts, key=min_id_by_text.get)

    return {
        doc_id: "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for doc_id, text in rows
    }


@pytest.fixture(scope="module")
def posts(spark):
    # The names and email addresses are synthetic.
    texts = [
        f"Posted by {name} on {day} May\n{random_sentence(day, 12)}\n\nPage {day} of 90\r\nWrite to {name}@example.org today"
        for day, name in enumerate(["ann", "ann", "ann", "bob", "cyd"])
    ]
    return documents(
        spark,
        [
            *texts,
            "Posted by mistake, then taken down\n10 20 30",
            "11 21 31",
            "12 22 32",
        ],
    )


@pytest.mark.parametrize(
    "limits", [{}, {"lines_per_task": 2}, {"broadcast_leaves": 0}], ids=str
)
def test_variable_fields_become_wildcards(posts, limits):
    assert sorted(
        map(
            tuple,
            find_recurring_templates(posts, TemplateTreeConfig(**limits)).collect(),
        )
    ) == [
        ("Page <*> of <*>", 5, 0),
        ("Posted by <*> on <*> May", 5, 0),
        ("Write to <*> today", 5, 0),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_only_recurring_lines(posts, keep_first):
    before = {row.doc_id: row.text for row in posts.collect()}
    after = {
        row.doc_id: row.text
        for row in drop_recurring_lines(posts, keep_first=keep_first).collect()
    }
    assert after == before | {
        day: random_sentence(day, 12) + "\n" for day in range(keep_first, 5)
    }


def test_drops_templated_lines_but_keeps_sentences_with_shared_prefix(spark):
    claims = [
        "vaccines cause autism",
        "Paris floods yearly",
        "cats hate water",
        *(random_sentence(n, 3) for n in range(30)),
    ]
    claims += ["pigs fly", "stones float", "fish sing"]
    sentences = [f"It is not true that {claim}" for claim in claims]
    texts = [
        f"{sentence}\nPosted by {random_sentence(n, 2)} on {n} May in News"
        for n, sentence in enumerate(sentences)
    ]
    actual_df = drop_recurring_lines(documents(spark, texts), keep_first=False)
    assert [row.text for row in sorted(actual_df.collect())] == sentences


def test_duplicate_documents_and_edge_cases_are_unchanged(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(document(20 + i, "same text\nsame text\nsame text") for i in range(5)),
    ]
    expected = [
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0) for row in rows
    ]
    assert to_multiset(
        drop_recurring_lines(documents(spark, rows)).collect()
    ) == to_multiset(expected)


def test_null_id_sorts_last_and_all_lines_can_be_dropped(spark):
    rows = [
        document(None, "Menu\none"),
        document(5, "Menu\ntwo"),
        document(6, "Menu\n Menu"),
        document(9, "Menu\ntwo"),
    ]
    actual = (
        drop_recurring_lines(documents(spark, rows))
        .select("doc_id", "text", "n_dropped_lines")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        [(None, "one", 1), (5, "Menu\ntwo", 0), (6, "", 2), (9, "Menu\ntwo", 0)]
    )


def test_query_matches_reference_implementation(spark, sample):
    data_dir, connection = sample
    actual = queries.deduplicate_lines(spark, data_dir).collect()
    expected = reference_deduplicate_lines(
        connection.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert {row.doc_id: row.text for row in actual} == expected
    assert any(row.n_dropped_lines for row in actual)
