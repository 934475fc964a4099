"""Lookup and join helpers for the small arrays within a single page or document."""

from cuverie.functions.sql import literal


def nth(items: str, position: int) -> str:
    """Return the element at a 1-based position (from the end if negative), or null if out of bounds."""
    return f"try_element_at({items}, {position})"


def first(items: str) -> str:
    return nth(items, 1)


def last(items: str) -> str:
    return nth(items, -1)


def last_containing(items: str, substring: str) -> str:
    return last(f"filter({items}, item -> contains(item, {literal(substring)}))")


def join_non_null(items: str, separator: str) -> str:
    """Join the non-null elements in order, or return null if there are none."""
    return f"CASE WHEN array_max({items}) IS NOT NULL THEN array_join({items}, {literal(separator)}) END"


def labelled(labels: str, values: str) -> str:
    """Zip two arrays into (label, value) structs, padding the shorter one with nulls."""
    return (
        f"zip_with({labels}, {values}, (l, v) -> named_struct('label', l, 'value', v))"
    )


def label_matches(label: str, keyword: str, exact: bool) -> str:
    return (
        f"{label} = {literal(keyword)}"
        if exact
        else f"contains({label}, {literal(keyword)})"
    )


def last_value_by_label(entries: str, keyword: str, exact: bool = False) -> str:
    """Return the value of the last entry whose label contains ``keyword``, or equals it if ``exact``."""
    return (
        last(
            f"filter({entries}, entry -> {label_matches('entry.label', keyword, exact)})"
        )
        + ".value"
    )
