"""Small test corpora and pure Python helpers. All texts are synthetic."""

import random
import re
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ka ki ku ta ti tu sk rk nn ä".split(),
    "south": "lo la mi mo na ni ción ez ue ñ".split(),
    "east": "ша ло ви ду ре ка".split(),
}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_sentence(seed, num_words, lang="north"):
    """Generate a sentence of ``num_words`` random words."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def replace_words(text, positions, prefix):
    """Replace the words at the given positions with tokens built from the prefix and position."""
    return " ".join(
        f"{prefix}x{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def document(doc_id, text, lang="north", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    """Create a DataFrame from ``document`` rows or plain texts, using each plain text's 0-based index as its ID."""
    rows = [
        row if isinstance(row, tuple) else document(index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), DOCUMENTS_SCHEMA
    )


def to_multiset(rows):
    """Return rows as a multiset, converting lists to tuples so they are hashable."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def min_reachable_ids(ids, has_edge):
    """Return the minimum non-null ID in each position's connected component, with edges given by ``has_edge(i, j)``."""
    components = []
    for node in range(len(ids)):
        adjacent = [
            comp for comp in components if any(has_edge(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    min_ids = {
        i: min((ids[j] for j in comp if ids[j] is not None), default=None)
        for comp in components
        for i in comp
    }
    return [min_ids[position] for position in range(len(ids))]


EDGE_CASE_DOCUMENTS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\n\v\f\r "),
    document(None, random_sentence(4, 70)),
    document(None, random_sentence(5, 70, "south"), "south"),
    (None, None, None, None, None),
    (6, random_sentence(6, 80), None, None, None),
    document(7, random_sentence(7, 90), source=""),
    document(7, random_sentence(7, 90), source=""),
    document(7, random_sentence(8, 90, "south"), "south"),
    document(-(2**63), random_sentence(7, 90)),
    document(2**63 - 1, "no\xa0break here \x00 ▁ 🙂 İ <s>\r\n\r\nlast\n"),
    document(10, "\n".join(random_sentence(seed, 300) for seed in range(100, 300))),
    document(11, "again " * 40_000),
    document(12, "x" * 100_000),
    document(13, "12 34 !!"),
]
