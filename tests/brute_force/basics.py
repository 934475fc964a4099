"""Unoptimized text normalization and grouping helpers for the reference implementations."""

import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq

NULL_TOKENS = ("", "None", "NULL", "empty")
FIELDS = (
    "website_id name vintage winery country region appellation soil color bottle_size grape viticulture "
    "apogee garde alcool price ranking image url website"
).split()


class InMemoryTables:
    """Expose a directory's Parquet tables as attributes, each lazily loaded as a list of dicts."""

    def __init__(self, data_dir):
        self.folder = data_dir

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(self, name, rows)
        return rows


def trim(text):
    return text and text.strip()


def present(text):
    return None if trim(text) in NULL_TOKENS else trim(text)


def lower(text):
    return text and text.lower()


def unquoted(value):
    return value.replace("'", " ") if isinstance(value, str) else value


def title(text):
    runs = ((is_alpha, "".join(run)) for is_alpha, run in groupby(text, str.isalpha))
    return "".join(
        run.capitalize() if is_alpha else run.lower() for is_alpha, run in runs
    )


def plain(text):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(c)
    )
    return unaccented.replace("œ", "oe").replace("æ", "ae").replace("ß", "ss")


def fold(text):
    return plain(text).replace("_", " ").replace("-", " ").replace(".", "").strip()


def compact(text):
    return "".join((text or "").split()).replace(",", ".")


def price(text):
    digits = compact(text).replace("€", "")
    return float(digits) or None if re.fullmatch(r"[0-9]+(\.[0-9]+)?", digits) else None


def year(text):
    return int(text) if re.fullmatch("[0-9]{4}", text or "") else None


def has_overlong_value(row):
    return any(isinstance(value, str) and len(value) > 400 for value in row.values())


@cache
def score(a, b):
    lcs_row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, lcs_row[j] = lcs_row[j], (
                diagonal + 1 if x == y else max(lcs_row[j], lcs_row[j - 1])
            )
    return round(Fraction(200 * lcs_row[-1], len(a) + len(b))) if a or b else 0


def group_by(rows, *keys):
    """Group rows into a dict keyed by one column's value, or by a tuple of values for a composite key."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def newest(rows, keys, order_by):
    return [
        max(group, key=lambda row: [row[name] for name in order_by])
        for group in group_by(rows, *keys).values()
    ]


def only(row, columns):
    return {name: row.get(name) for name in columns}


def values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def most_common_value(items):
    counts = Counter(items)
    return min(counts, key=lambda item: (-counts[item], item), default=None)


def mean(numbers):
    return sum(numbers) / len(numbers) if numbers else None


def families(nodes, edges):
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
