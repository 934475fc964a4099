"""Applying locators to a column of HTML.

Python only finds what each locator yields, in one pass over each page. Choosing among the hits, pairing labels with
values and tidying text is left to native expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cuverie.functions import urls
from cuverie.functions.arrays import nth
from cuverie.functions.markup import Locator, Page
from cuverie.functions.sql import to_columns
from cuverie.schemas import TEXT, record

Locators = Mapping[str, str | Locator]


def locate_by_layout(
    pages: DataFrame, layout: str, layouts: Mapping[str, Locators]
) -> DataFrame:
    """Replace ``html`` by ``hits``, a struct with one list per locator of the layout that each page names.

    ``layout`` is a SQL expression. Lists that belong to other layouts are null, as are all for a null page.
    """
    checked = {
        key: {
            name: Locator(value) if isinstance(value, str) else value
            for name, value in locators.items()
        }
        for key, locators in layouts.items()
    }
    names = sorted({name for locators in checked.values() for name in locators})
    hits_type = record(**dict.fromkeys(names, ArrayType(TEXT)))
    arrow_type = to_arrow_type(hits_type)

    def hits_in(key: str | None, html: str | None) -> dict:
        if html is None or key not in checked:
            return {}
        page = Page(html)
        return {name: page.read(locator) for name, locator in checked[key].items()}

    @F.arrow_udf(hits_type)
    def find_hits(keys: pa.Array, htmls: pa.Array) -> pa.Array:
        # Copies of a page compress so well that a task may be handed very many; they are parsed once per batch.
        read = cache(hits_in)
        return pa.array(
            [read(key, html.as_py()) for key, html in zip(keys.to_pylist(), htmls)],
            arrow_type,
        )

    return pages.withColumn("hits", find_hits(F.expr(layout), "html")).drop("html")


def locate(pages: DataFrame, locators: Locators) -> DataFrame:
    """``locate_by`` for pages that all have the same layout."""
    return locate_by_layout(pages, "''", {"": locators})


@dataclass(frozen=True)
class Field:
    """One line of an extraction profile.

    ``pick`` is the hit to keep, counted from 1 or from the end if negative; None keeps the list of all. ``fallback``
    is tried when the locator misses. ``absolute`` completes root-relative links from the page's ``url``. ``label``
    keeps only the locator's texts that the page shows under that label.
    """

    name: str
    locator: str
    fallback: str | None = None
    pick: int | None = 1
    absolute: bool = False
    label: str | None = None

    @property
    def attempts(self) -> list[tuple[str, str | None]]:
        """The pairs (locator, label) to try in turn."""
        return [(self.locator, self.label)] + (
            [(self.fallback, None)] if self.fallback else []
        )


def extract(pages: DataFrame, profile: Sequence[Field]) -> DataFrame:
    """Replace ``html`` by one column per field of the profile. A miss gives null, or an empty list."""
    used = dict.fromkeys(attempt for field in profile for attempt in field.attempts)
    aliases = {attempt: f"locator_{number}" for number, attempt in enumerate(used)}

    def value(field: Field) -> str:
        choices = [f"hits.{aliases[attempt]}" for attempt in field.attempts]
        if field.pick is None:
            lists = ", ".join(
                f"CASE WHEN size({hits}) > 0 THEN {hits} END" for hits in choices
            )
            found = f"coalesce({lists}, array())"
            return (
                f"transform({found}, href -> {urls.absolute('href', 'url')})"
                if field.absolute
                else found
            )
        found = "coalesce(" + ", ".join(nth(hits, field.pick) for hits in choices) + ")"
        return urls.absolute(found, "url") if field.absolute else found

    located = locate(
        pages,
        {alias: Locator(text, label=label) for (text, label), alias in aliases.items()},
    )
    return located.withColumns(
        to_columns(**{field.name: value(field) for field in profile})
    ).drop("hits")
