"""Helpers for comparing results as multisets of rows."""

from collections import Counter

import pyarrow.parquet as pq


def collect_as_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def stored_rows(table_path):
    """Read a table's rows directly from Parquet, excluding underscore-prefixed internal columns."""
    table = pq.read_table(table_path, partitioning=None)
    return table.select(
        [name for name in table.column_names if not name.startswith("_")]
    ).to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple(
            sorted((name, _to_comparable(member)) for name, member in value.items())
        )
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and rounding floats to 11 significant digits."""
    actual, expected = (
        Counter(map(_to_comparable, rows)) for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {[dict(row) for row in unexpected[:2]]}\n"
        f"{len(missing)} rows lacking, such as {[dict(row) for row in missing[:2]]}"
    )
